"""All hosts and paths in these tests are synthetic."""

from urllib.parse import urlsplit

import pytest

from segmentry.llm.queries import URL_RULES, url_verdicts
from segmentry.llm.url_filter import UrlRule, fit_templates, classify_urls
from tests.llm.corpus import random_words, read_sample_rows, with_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "url string, bad boolean"

# URL pattern of each site section, mapped to the number of bad pages per ten labeled pages.
SECTIONS = {
    "shop.test/en/{number}": 1,
    "shop.test/fr/{number}": 1,
    "shop.test/tag/{word}": 10,
    "shop.test/search/{word}": 10,
    "shop.test/file/{hexadecimal}.pdf": 5,
    "wiki.test/tag/{word}": 0,
    "mirror.test/a/x/{number}": 10,
    "mirror.test/a/y/{number}": 0,
    "mirror.test/b/x/{number}": 0,
    "mirror.test/b/y/{number}": 10,
}


@pytest.fixture(scope="module")
def judged(table):
    """Return the verdict, template and purity per section. Half of the pages are unlabeled."""
    rows = [("http://shop.test/about", True, "one bad label")]
    rows += [("http://shop.test/about", None, "one bad label")] * 5
    for seed, (section, n_bad) in enumerate(SECTIONS.items()):
        for number, word in enumerate(random_words(seed, 80)):
            path = section.format(
                number=number, word=word + word, hexadecimal=f"{7**number:032x}"
            )
            rows.append(
                (
                    f"https://{path}",
                    number % 10 < n_bad if number < 40 else None,
                    section,
                )
            )
    pages_df = table(f"{PAGES_SCHEMA}, section string", rows)
    verdicts_df = classify_urls(
        pages_df, fit_templates(pages_df), [UrlRule("allow", "shop.test", "/search/")]
    )
    results = (
        verdicts_df.select("section", "verdict", "template", "purity")
        .distinct()
        .collect()
    )
    assert len(results) == len(SECTIONS) + 1
    return {row.section: row for row in results}


def test_variable_segments_become_wildcards_and_similar_branches_merge(judged):
    assert [judged[section].template for section in SECTIONS] == [
        *["/{en+1}/{n}"] * 2,
        *["/{search+1}/*"] * 2,
        *("/file/{id}.pdf", "/tag/*", "/a/x/{n}", "/a/y/{n}", "/b/x/{n}", "/b/y/{n}"),
    ]


def test_high_purity_templates_are_blocked_per_host_unless_allowed_by_rule(judged):
    assert {section for section, row in judged.items() if row.verdict == "block"} == {
        "shop.test/tag/{word}",
        "mirror.test/a/x/{number}",
        "mirror.test/b/y/{number}",
    }


def test_purity_is_smoothed_with_host_and_corpus_priors(judged):
    host_prior = (109 + 4 * 189 / 401) / (201 + 4)
    assert judged["one bad label"].purity == pytest.approx(
        (1 + 4 * host_prior) / (1 + 4)
    )
    assert judged["shop.test/tag/{word}"].purity == pytest.approx(
        (80 + 4 * host_prior) / (80 + 4)
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_edge_case_urls_and_longest_rule_match(table):
    deep_path = "/x" * 50_000
    cases = [
        (
            "HTTP://M.Example.NET/en/a?b#c",
            "m.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        *[("http://net/", "net", "/", "net/", "block")] * 2,
        ("http://example.net?q=/en/", "example.net", "", None, "allow"),
        (
            "http://É.Example.com/de/\n",
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        ("http://a@example.com:80/de/", "a@example.com:80", "/de/", None, "allow"),
        ("://a.org/fr/x://b.net/", "a.org", "/fr/x://b.net/", "org/fr/", "allow"),
        (f"http://a.test{deep_path}", "a.test", deep_path, None, "allow"),
        *((url, "", "", None, "allow") for url in (None, "", "example.net/")),
    ]
    pages_df = table(PAGES_SCHEMA, [(case[0], None) for case in cases])
    pages_df = with_conflicting_columns(pages_df, "host", "shape", "rule", "rejected")
    verdicts_df = classify_urls(pages_df, fit_templates(pages_df), URL_RULES)
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), cases
    )


def test_empty_input_returns_no_rows(table):
    assert classify_urls(
        table(PAGES_SCHEMA, []), fit_templates(table(PAGES_SCHEMA, []))
    ).isEmpty()


def test_classifies_all_sample_pages_without_python_udfs(spark, sample, scalable_plans):
    rows = url_verdicts(spark, sample).collect()
    pages = read_sample_rows(sample, "pages", "page_id", "url")
    assert_same_rows(
        [row[:3] for row in rows], [(i, *urlsplit(url)[1:3]) for i, url in pages]
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in URL_RULES}
    assert {row.rule for row in rows} == {None, *verdict_by_rule}
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.purity >= 0.7 else "allow"
        )
        assert 0 < row.purity < 1
