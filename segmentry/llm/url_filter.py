"""URL filtering by explicit rules and a learned tree of path templates, using only SQL functions.

A path tree is built for each host in three steps:

1. Replace variable segments with wildcards: ``{id}`` for identifiers, ``{n}`` for numbers and ``*``
   for segments that occur in few of the host's pages.
2. Merge sibling branches with similar label distributions to pool their counts. For example,
   ``/{de+2}/{n}`` covers ``de`` and two other siblings.
3. Compute each template's purity: its bad-label rate smoothed towards the host rate, which is in
   turn smoothed towards the corpus rate. Templates that reach the purity threshold are rejected,
   including their unlabelled pages.

The tree is stored as rows of counts, so no task has to collect all of a host's data.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asin,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    format_string,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    sqrt,
    struct,
    translate,
    try_divide,
    when,
)

from segmentry.llm.documents import unpack_row, pack_row
from segmentry.llm.salting import salted_join, with_group_totals
from segmentry.operators.joins import join_lookup
from segmentry.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_COUNT_COLUMNS = ("n_pages", "n_labelled", "n_bad")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeOptions:
    """Options for building and scoring path templates.

    Segments with fewer than ``min_pages`` pages become wildcards. The tree has ``n_levels`` levels,
    and the last holds the remainder of the path. Siblings with at least ``min_labels`` labels each
    are merged if their bad-label rates fall in the same band of width ``effect_size`` (Cohen's h)
    and none of their paths deviates from the pooled rate by more than ``max_z`` standard errors.
    ``smoothing`` is the pseudo-count of the purity prior. Templates with a purity of at least
    ``min_purity`` are rejected.
    """

    min_pages: int = 3
    n_levels: int = 12
    min_labels: int = 5
    effect_size: float = 0.8
    max_z: float = 3.0
    smoothing: float = 4.0
    min_purity: float = 0.7


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def fit_templates(pages: DataFrame, options: TreeOptions = TreeOptions()) -> DataFrame:
    """Fit the template tree on each page's ``url`` and ``bad`` label, which is null if unknown.

    Returns the ``template``, ``purity`` and ``rejected`` flag for each ``host`` and path ``shape``.
    Duplicate rows are counted separately. If there are no labels, every purity is 0.
    """
    url = col("url")
    is_bad = col("bad").cast("boolean")
    shapes = materialize(
        pages.groupBy(
            url_host(url).alias("host"), _path_shape(url_path(url)).alias("shape")
        ).agg(
            count("*").alias("n_pages"),
            count(is_bad).alias("n_labelled"),
            count_if(is_bad).alias("n_bad"),
        )
    )
    shapes = materialize(_replace_rare_segments(shapes, options))
    patterns = materialize(shapes.groupBy("host", "pattern").agg(*_sum_counts()))
    templates = _add_template_purity(
        materialize(_merge_branches(patterns, options)), options
    )
    scored = salted_join(
        shapes.drop(*_COUNT_COLUMNS), templates, ["host", "pattern"], "shape"
    )
    return materialize(scored.drop("pattern"))


def classify_urls(
    pages: DataFrame, templates: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` to every page.

    The longest matching rule applies, with ties broken by rule order. If no rule matches, the page
    is blocked if its template is rejected; unseen path shapes are allowed. A URL that is null or
    lacks ``://`` has an empty host and path. Long URLs are not truncated. All rows and columns are
    preserved, except that existing columns with the output names are overwritten.
    """
    url = col("url")
    parsed = pages.select(
        pack_row(), url_host(url).alias("host"), url_path(url).alias("path")
    )
    host, path = col("host"), col("path")
    joined = join_lookup(
        parsed.withColumn("shape", _path_shape(path)), templates, ["host", "shape"]
    )
    joined = joined.withColumn("rule", _match_longest_rule(host, path, rules))
    return unpack_row(
        joined,
        host=host,
        path=path,
        rule=col("rule.name"),
        verdict=coalesce("rule.verdict", when(col("rejected"), BLOCK), lit(ALLOW)),
        template=col("template"),
        purity=col("purity"),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(
        regexp_extract(url.cast("string"), _HOST_AND_PATH_PATTERN, group), lit("")
    )


def _match_longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(str(rule)).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(is_match, rule_struct)

    sorted_rules = sorted(rules, key=lambda rule: -len(str(rule)))
    null_rule = lit(None).cast("struct<name: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), null_rule)


def _path_shape(path: Column) -> Column:
    return regexp_replace(
        regexp_replace(path, "[0-9A-Fa-f-]{16,}", "{id}"), "[0-9]+", "{n}"
    )


def _sum_counts(prefix: str = "n") -> list[Column]:
    """Return a sum expression for each count column, aliased like ``<prefix>_pages``."""
    return [
        F.sum(name).alias(prefix + name.removeprefix("n")) for name in _COUNT_COLUMNS
    ]


def _explode_segments(
    paths: DataFrame, path_col: str, options: TreeOptions
) -> DataFrame:
    """Explode paths into one row per segment. The empty leading segment is the root."""
    segments = split(path_col, "/", options.n_levels + 1)
    return paths.withColumn("segments", segments).select(
        "*", posexplode("segments").alias("depth", "segment")
    )


def _reassemble_paths(
    nodes: DataFrame, path_col: str, segment: Column, output_col: str
) -> DataFrame:
    """Group back to one row per path, concatenating the ``segment`` values into ``output_col``."""
    sorted_segments = sort_array(
        collect_list(struct("depth", segment.alias("segment")))
    )
    new_path = array_join(sorted_segments["segment"], "/").alias(output_col)
    return nodes.groupBy("host", path_col, *_COUNT_COLUMNS).agg(new_path)


def _replace_rare_segments(shapes: DataFrame, options: TreeOptions) -> DataFrame:
    nodes = with_group_totals(
        _explode_segments(shapes, "shape", options),
        ["host", "depth", "segment"],
        "shape",
        *_sum_counts("segment"),
    )
    is_rare = (col("segment_pages") < options.min_pages) & (col("segment") != "")
    segment_pattern = when(is_rare, "*").otherwise(col("segment"))
    return _reassemble_paths(nodes, "shape", segment_pattern, "pattern")


def _merge_branches(patterns: DataFrame, options: TreeOptions) -> DataFrame:
    """Assign each pattern a template by merging similar siblings at all levels in a single pass."""
    nodes = _explode_segments(patterns, "pattern", options).selectExpr(
        *("host", "pattern", *_COUNT_COLUMNS, "depth", "segment"),
        "slice(segments, 1, depth) AS above",
        "slice(segments, depth + 2, size(segments)) AS below",
    )
    branch_keys = ["host", "above", "segment"]
    sibling_keys = ["host", "above", "band"]
    arcsine_rate = 2 * asin(sqrt(col("branch_bad") / col("branch_labelled")))
    has_min_labels = col("branch_labelled") >= max(options.min_labels, 1)
    banded = materialize(
        with_group_totals(
            nodes, branch_keys, "pattern", *_sum_counts("branch"), having=has_min_labels
        )
        .filter("n_labelled > 0")
        .withColumn("band", floor(arcsine_rate / options.effect_size))
    )

    # Siblings with equal totals can have opposite rates in their subtrees, so also compare by path.
    pooled = with_group_totals(
        banded, [*sibling_keys, "below"], "pattern", *_sum_counts("pool")
    )
    pooled_rate = col("pool_bad") / col("pool_labelled")
    n_labelled = col("n_labelled")
    standard_error = sqrt(n_labelled * pooled_rate * (1 - pooled_rate))
    is_outlier = (
        F.abs(col("n_bad") - n_labelled * pooled_rate) > options.max_z * standard_error
    )
    outlier_flags = pooled.groupBy(*sibling_keys, "segment").agg(
        bool_or(is_outlier).alias("departs")
    )
    mergeable = materialize(outlier_flags.filter("NOT departs"))

    merged_name = format_string("{%s+%d}", F.min("segment"), count("*") - 1)
    merged = with_group_totals(
        mergeable,
        sibling_keys,
        "segment",
        when(count("*") > 1, merged_name).alias("merged"),
    )
    joined = salted_join(
        nodes, merged.select(*branch_keys, "merged"), branch_keys, "pattern", "left"
    )
    return _reassemble_paths(
        joined, "pattern", coalesce("merged", "segment"), "template"
    )


def _add_template_purity(patterns: DataFrame, options: TreeOptions) -> DataFrame:
    """Add the smoothed purity of each pattern's template."""

    def smooth_rate(prefix: str, prior: Column) -> Column:
        n_bad = col(f"{prefix}_bad")
        n_labelled = col(f"{prefix}_labelled")
        rate = try_divide(
            n_bad + options.smoothing * prior, n_labelled + options.smoothing
        )
        return coalesce(rate, prior)

    corpus_rate = (
        patterns.agg(try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[0] or 0.0
    )
    with_totals = with_group_totals(patterns, ["host"], "pattern", *_sum_counts("host"))
    with_totals = with_group_totals(
        with_totals, ["host", "template"], "pattern", *_sum_counts("template")
    )
    purity = smooth_rate("template", smooth_rate("host", lit(corpus_rate)))
    return with_totals.select(
        *("host", "pattern", "template"),
        purity.alias("purity"),
        (purity >= options.min_purity).alias("rejected"),
    )
