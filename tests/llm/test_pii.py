"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql.functions import col

from segmentry.llm.mentions import PII_ENTITY_TYPES, EntityType, find_mentions
from segmentry.llm.pii import DisclosureLimits, sanitise, sanitise_texts
from segmentry.llm.queries import personal_data
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match):
    weighted = (
        digit * (1 + pos % 2) for pos, digit in enumerate(extract_digits(match)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 13 <= len(extract_digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}


def reference_mentions(text):
    return [
        (match.start(), match.end(), kind)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def reference_added_spans(texts):
    """Return each document's spans of terms that exceed the default disclosure limits."""
    term_counts = Counter()
    cooccurrences = Counter()
    context_sizes = Counter()
    non_pii_terms = {}
    for doc_id, text in texts:
        term_counts.update(
            f for t in re.findall(r"[^\W_]+", text.lower()) for f in (t, t[:3] + "*")
        )
        mentions, non_pii_terms[doc_id] = sorted(reference_mentions(text)), []
        starts = [
            max([0] + [m[1] for m in mentions[:i]]) for i in range(len(mentions) + 1)
        ]
        ends = [m[0] for m in mentions] + [len(text)]
        gaps = [
            list(re.compile(r"[^\W_]+").finditer(text, *gap))
            for gap in zip(starts, ends)
        ]
        for i, (start, end, kind) in enumerate(mentions):
            value = text[start:end].lower()
            entity = kind, (
                value if kind in ("email", "ip") else str(extract_digits(value))
            )
            for term in (match[0].lower() for match in gaps[i][-8:] + gaps[i + 1][:8]):
                cooccurrences.update([(entity, term), (entity, term[:3] + "*")])
                context_sizes[entity] += 1
            non_pii_terms[doc_id] = sum(gaps, [])
    risky_forms = set()
    n_terms = term_counts.total() / 2
    for (entity, form), count in cooccurrences.items():
        information_content = -math.log2(context_sizes[entity] / n_terms)
        if math.log2(count / term_counts[form]) + information_content > max(
            0.9 * information_content, 8
        ):
            risky_forms.add(form)
    return {
        doc_id: [
            (
                *term.span(),
                (
                    "removed"
                    if term[0].lower()[:3] + "*" in risky_forms
                    else "generalised"
                ),
            )
            for term in terms
            if term[0].lower() in risky_forms
        ]
        for doc_id, terms in non_pii_terms.items()
    }


def test_mentions_match_reference_regexes(corpus):
    parts = [
        *"@@..--+ _(a1",
        "\U0001f600",
        "é",
        "255",
        "256",
        "007",
        "a@b.c",
        "1.2.3.4",
        "+1 555",
    ]
    parts += ["4111 1111 1111 1111", "0000000000000", "99999999999"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3_000)]
    actual = corpus(texts).select(find_mentions(col("text"))).collect()
    assert [[m[:3] for m in row[0]] for row in actual] == [
        sorted(reference_mentions(t)) for t in texts
    ]


def test_quasi_identifiers_are_generalised_or_removed_and_common_terms_are_kept(corpus):
    background_text = "please write to the market about marble and marzipan " * 600
    texts = [
        "please write to Marisol Quixby \U0001f600 mq@example.org about marble",
        "the market 10.0.0.1 " + "please write " * 10 + "to QUIXBY",
        background_text,
        "A clean text keeps its rare words, such as xylophone.",
    ]
    result = (
        sanitise(corpus(texts), DisclosureLimits(max_share=0.8))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == [
        "please write to mar* [REMOVED] \U0001f600 [EMAIL] about marble",
        "the market [IP] " + "please write " * 10 + "to [REMOVED]",
        *texts[2:],
    ]
    spans = [(texts[0][span.start : span.end], span.kind) for span in result[0].spans]
    assert spans == [
        ("Marisol", "generalised"),
        ("Quixby", "removed"),
        ("mq@example.org", "email"),
    ]


def test_edge_cases(table):
    pathological_text = "a" * 300_000 + " @ " + "1 " * 150_000 + "x " + "7" * 100_000
    pathological_text += ". b@" + "c." * 50_000 + "d"
    cases = [
        ("\ufeffa@b.co\ufeff", "\ufeff[EMAIL]\ufeff"),
        ("root@10.0.0.1 and +4111111111111111.", "[EMAIL] and +[CARD]."),
        ("+1.22.33.44 55 66", "[PHONE]"),
        ("x 1.2.3.4 " * 20_000, "x [IP] " * 20_000),
        (
            pathological_text,
            pathological_text[: pathological_text.index("b@")] + "[EMAIL]",
        ),
        *((text, text) for text in EDGE_CASE_TEXTS),
    ]
    cases += cases[:2]
    docs = table(
        f"{DOCS_SCHEMA}, n_chars int", [(None, before, -1) for before, _ in cases]
    )
    docs = with_conflicting_columns(docs, "spans", "mentions", "term")
    result = sanitise_texts(docs, DisclosureLimits(max_bits=math.inf))
    assert result.dtypes == docs.dtypes
    expected = [(new, -1 if new == old else len(new), "extra") for old, new in cases]
    assert_same_rows(result.select("text", "n_chars", "spans"), expected)
    assert sanitise(table(DOCS_SCHEMA, [])).isEmpty()


def test_redacts_custom_entity_types(corpus):
    entity_types = (*PII_ENTITY_TYPES, EntityType("diagnosis", r"(?i)\bgout\b"))
    assert (
        sanitise(corpus(["Gout: a@b.co"]), kinds=entity_types).first().text
        == "[DIAGNOSIS]: [EMAIL]"
    )


def test_rows_are_preserved_when_custom_validator_returns_null(corpus):
    entity_types = (
        *PII_ENTITY_TYPES,
        EntityType("age", "[0-9]+", lambda match: match.try_cast("int") < 120),
    )
    texts = ["aged 42", "order 99999999999", "no number", None]
    result = sanitise_texts(corpus(texts), kinds=entity_types)
    assert_same_rows(result, list(enumerate(["aged [AGE]", *texts[1:]])))


def test_sample_matches_reference_without_python_udfs(spark, sample, scalable_plans):
    texts = read_sample_rows(sample, "documents", "doc_id", "text")
    expected = []
    added_spans = reference_added_spans(texts)
    for doc_id, text in texts:
        mentions, term_spans = reference_mentions(text), sorted(
            added_spans[doc_id], key=lambda span: span[2]
        )
        serialized = [
            f"{kind}:{start}:{end}" for start, end, kind in mentions + term_spans
        ]
        digest = hashlib.sha256(
            ",".join(serialized[: len(mentions)]).encode()
        ).hexdigest()
        counts = (sum(span[2] == kind for span in mentions) for kind in REFERENCE_RULES)
        expected.append((doc_id, *counts, digest, ",".join(serialized)))
    assert {span[2] for spans in added_spans.values() for span in spans} == {
        "generalised",
        "removed",
    }
    assert_same_rows(personal_data(spark, sample), expected)
