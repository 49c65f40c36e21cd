"""Information-theoretic sanitisation of personal data, with SQL functions only.

Masking an address is not enough if the words around it give its owner away. The corpus tells how
much they do (Sánchez and Batet, 2016). An entity's context is the few terms on each side of its
mentions. If that context is a share p(e) of all terms in the corpus, and holds a share p(e|t) of
the occurrences of a term t, then

    information of the entity     IC  = -log2 p(e)
    what the term says about it   PMI = log2 (p(e|t) / p(e))

and the term discloses the share PMI / IC of the entity. A term that discloses too much of any
entity is generalised to its first letters if those disclose little enough, and removed otherwise.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    log2,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract_all,
    reverse,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from segmentry.llm.arrays import let_bind
from segmentry.llm.documents import unpack_row, pack_row
from segmentry.llm.mentions import (
    PII_ENTITY_TYPES,
    EntityType,
    find_mentions,
    gaps_between,
    has_mention,
    find_match_spans,
    span,
)
from segmentry.llm.salting import salted_join, with_group_totals
from segmentry.operators.joins import join_lookup
from segmentry.session import run_concurrently
from segmentry.sources.scratch import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


@dataclass(frozen=True)
class DisclosureLimits:
    """When a term says too much.

    A context reaches ``window`` terms to each side, or up to the next mention. A term is risky if
    it discloses more than ``max_share`` of an entity, and that is more than ``max_bits``; fewer
    bits single out nobody. A generalised term keeps ``kept_letters`` and ends in ``*``.
    """

    window: int = 8
    max_share: float = 0.9
    max_bits: float = 8.0
    kept_letters: int = 3


def sanitise(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    kinds: Sequence[EntityType] = PII_ENTITY_TYPES,
) -> DataFrame:
    """Replace protected entities, and the terms that reveal them, in each whole ``text``.

    Adds ``spans``: the ``start, end, kind, replacement`` of every change, by start, in code points
    of the original text. All texts count in the statistics, but one that mentions no entity stays
    as it is, as do null and empty ones. Repeated rows are each changed alike. Every row and column
    is kept, apart from a column named ``spans``; no id is needed.
    """
    return unpack_row(
        _sanitise_rows(docs, limits, kinds), text=col("text"), spans=col("spans")
    )


def sanitise_texts(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    kinds: Sequence[EntityType] = PII_ENTITY_TYPES,
) -> DataFrame:
    """Like ``sanitise``, but with only the given columns. A changed text gets a new ``n_chars``."""
    results = {"text": col("text")}
    if count_type := dict(docs.dtypes).get("n_chars"):
        recounted = when(size("spans") > 0, length("text").cast(count_type))
        results["n_chars"] = recounted.otherwise(col("row.n_chars"))
    return unpack_row(_sanitise_rows(docs, limits, kinds), **results)


def _sanitise_rows(
    docs: DataFrame, limits: DisclosureLimits, kinds: Sequence[EntityType]
) -> DataFrame:
    """Each ``row`` with its new ``text`` and its ``spans``. Texts without a mention never move."""
    rows = docs.select(pack_row())
    text = make_valid_utf8(coalesce(col("row.text").cast("string"), lit("")))
    numbered = rows.filter(has_mention(text, kinds)).withColumns(
        {
            "mentions": find_mentions(text, kinds),
            "number": monotonically_increasing_id(),
        }
    )
    all_terms = rows.select(explode(_extract_terms(text)).alias("term"))
    exposed, term_counts = run_concurrently(
        docs.sparkSession,
        lambda: materialize(numbered),
        lambda: materialize(all_terms.groupBy(lower("term").alias("form")).count()),
    )
    gaps = gaps_between(text, col("mentions"))
    risky = _find_risky_terms(
        _extract_context_terms(exposed, gaps, limits.window), term_counts, limits
    )

    masks = transform(
        "mentions",
        lambda m: span(
            m["start"], m["end"], kind=m["kind"], replacement=_mask(m["kind"])
        ),
    )
    changed = (
        exposed.join(
            _find_risky_term_spans(exposed, gaps, risky).hint("shuffle_hash"),
            "number",
            "left",
        )
        .withColumn("spans", sort_array(concat(masks, coalesce("added", array()))))
        .select("row", _replace_spans(text, col("spans")).alias("text"), "spans")
    )
    untouched = rows.filter(~has_mention(text, kinds)).select(
        "row", col("row.text").cast("string"), array().cast(_SPANS_SCHEMA)
    )
    return changed.union(untouched)


def _extract_terms(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TERM_PATTERN), 0)


def _generalise(term: Column, limits: DisclosureLimits) -> Column:
    return concat(substring(term, 1, limits.kept_letters), lit("*"))


def _mask(kind: Column) -> Column:
    return concat(lit("["), upper(kind), lit("]"))


def _extract_context_terms(exposed: DataFrame, gaps: Column, window: int) -> DataFrame:
    """One row of ``entity`` and ``term`` for each term near each mention."""

    def around(terms: Column) -> Column:
        def context(mention: Column, number: Column) -> Column:
            before = F.slice(reverse(terms[number]), 1, window)
            after = F.slice(terms[number + 1], 1, window)
            near = concat(before, after).alias("near")
            return struct(mention["entity"].alias("entity"), near)

        return transform("mentions", context)

    return (
        exposed.select(
            inline(
                let_bind(
                    transform(gaps, lambda gap: _extract_terms(gap["value"])), around
                )
            )
        )
        .select("entity", explode("near").alias("term"))
        .withColumn("term", lower("term"))
    )


def _find_risky_terms(
    contexts: DataFrame, term_counts: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Each ``term`` that says too much about some entity, with its ``kind`` and ``replacement``.

    Terms and their generalisations are both counted and judged as forms, in the same pass.
    """
    form = col("form")
    general_counts = term_counts.groupBy(_generalise(form, limits).alias("form")).sum(
        "count"
    )
    n_terms = term_counts.agg(F.sum("count")).first()[0] or 1

    both_forms = explode(array("term", _generalise(col("term"), limits))).alias("form")
    pairs = contexts.select("entity", both_forms).groupBy("entity", "form")
    pairs = materialize(pairs.agg(count("*").alias("together")))
    entity_share = (F.sum("together") / 2 / n_terms).alias("entity_share")
    pairs = materialize(with_group_totals(pairs, ["entity"], "form", entity_share))
    pairs = salted_join(pairs, term_counts.union(general_counts), ["form"], "entity")

    information = -log2("entity_share")
    disclosed = log2(col("together") / col("count")) + information
    too_much = disclosed > greatest(
        limits.max_share * information, lit(limits.max_bits)
    )
    forms = materialize(pairs.filter(too_much).select("form").distinct())

    terms = forms.filter(~form.endswith("*")).select(
        form.alias("term"), _generalise(form, limits).alias("form")
    )
    risky_generals = forms.filter(form.endswith("*")).withColumn("kind", lit(REMOVED))
    return materialize(
        salted_join(terms, risky_generals, ["form"], "term", "left").select(
            "term",
            coalesce("kind", lit(GENERALISED)).alias("kind"),
            coalesce(_mask(col("kind")), form).alias("replacement"),
        )
    )


def _find_risky_term_spans(
    exposed: DataFrame, gaps: Column, risky: DataFrame
) -> DataFrame:
    """For each numbered text that has risky terms outside its mentions, their spans."""
    terms = (
        exposed.select("number", explode(gaps).alias("gap"))
        .selectExpr("number", "gap.start AS shift", "gap.value AS gap")
        .select("number", "shift", inline(find_match_spans(col("gap"), _TERM_PATTERN)))
        .select("number", "shift", "start", "end", lower("value").alias("term"))
    )
    start = col("shift") + col("start")
    end = col("shift") + col("end")
    found = span(start, end, kind=col("kind"), replacement=col("replacement"))
    return (
        join_lookup(terms, risky, ["term"], "inner")
        .groupBy("number")
        .agg(collect_list(found).alias("added"))
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """The text with each span replaced. A span that lies within an earlier one adds nothing."""

    def part(gap: Column, change: Column) -> Column:
        shown = when(change["end"] > gap["start"], change["replacement"])
        return concat_ws("", gap["value"], shown)

    return array_join(zip_with(gaps_between(text, spans), spans, part), "")
