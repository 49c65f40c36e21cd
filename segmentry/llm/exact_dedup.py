"""Sort-based exact deduplication, using only Spark SQL functions.

The normalised bytes are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent within a range, and each row is compared in full with the previous row. Equality is
never decided by a hash.

To handle skew, the range key is salted with a hash of the row's id and input partition. Boundaries
can therefore fall inside a large duplicate group, even one with a single id, and spread it over a
number of ranges proportional to its size. The few runs that cross a boundary are merged
afterwards, again by their full content.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc_nulls_last,
    get,
    inline,
    lag,
    lit,
    lower,
    lpad,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from segmentry.llm.arrays import let_bind
from segmentry.llm.documents import unpack_row, select_id_and_text, pack_row
from segmentry.session import shuffle_partitions
from segmentry.sources.scratch import materialize

KeepPolicy = Literal["smallest", "largest"]
Normaliser = Callable[[Column], Column]

_SAMPLES_PER_RANGE = 50

# A range key holds a prefix of the text and a hash of the full text, so it stays short for any text
# length. Both are used only for partitioning; sorting and comparison use the full text.
_PREFIX_BYTES = 16
_CONTENT_KEY_DIGITS = 2 * _PREFIX_BYTES + 16


def unchanged(text: Column) -> Column:
    """Return the text as is, so that only identical texts match."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, collapse each run of whitespace to a single space, and trim it."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Among rows with the same normalised text, the one with the smallest or largest id is kept, with
    null ids ranked last. Null text is treated as empty, and texts of any length are compared in
    full. Identical rows all count towards the group size, and exactly one row per group is kept.
    Other columns are ignored.
    """
    runs = _sorted_runs(
        _assign_ranges(select_id_and_text(docs), normalise), normalise, keep
    )
    merged = _merge_boundary_runs(materialize(_summarize_runs(runs)), keep)
    return merged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = unchanged, keep: KeepPolicy = "smallest"
) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with all columns unchanged.

    Every row is shuffled once. Only the first row of each run that may cross a range boundary is
    materialized.
    """
    with_ranges = _assign_ranges(docs, normalise)
    interior_rows, boundary_rows = (
        _sorted_runs(with_ranges.filter(condition), normalise, keep).filter("leads")
        for condition in ("NOT at_border", "at_border")
    )
    boundary_rows = boundary_rows.selectExpr(
        "*", "position AS run", "doc_id AS keep_id", "1 AS group_size"
    )
    deduped_boundary_rows = _merge_boundary_runs(
        materialize(boundary_rows), keep
    ).filter("kept")
    return unpack_row(
        interior_rows.select("row").union(deduped_boundary_rows.select("row"))
    )


def _id_and_content(normalise: Normaliser) -> dict[str, Column]:
    text = coalesce(col("row.text").cast("string"), lit(""))
    return {
        "doc_id": col("row.doc_id").cast("bigint"),
        "content": normalise(text).cast("binary"),
    }


def _assign_ranges(docs: DataFrame, normalise: Normaliser) -> DataFrame:
    """Assign each ``row`` a ``range``, and set ``at_border`` if its content is on a boundary."""
    n_ranges = shuffle_partitions(docs.sparkSession)
    rows = docs.select(pack_row())
    range_key = _place(**_id_and_content(normalise))
    bounds = _sample_range_bounds(rows.select(range_key), n_ranges)
    assignment = transform(
        array(range_key), lambda key: _find_range(key, bounds, n_ranges)
    )
    return rows.select("row", inline(assignment))


def _sorted_runs(rows: DataFrame, normalise: Normaliser, keep: KeepPolicy) -> DataFrame:
    """Sort and number the rows of each range, and flag the first row of each run of equal content.

    ``content`` is retained only on the first row of a run that may continue in another range.
    """
    partitioned = rows.repartitionById(shuffle_partitions(rows.sparkSession), "range")
    partitioned = partitioned.withColumns(_id_and_content(normalise))
    id_order = (
        asc_nulls_last("doc_id") if keep == "smallest" else desc_nulls_last("doc_id")
    )
    range_window = Window.partitionBy("range").orderBy("content", id_order)
    ranked = partitioned.withColumns(
        {
            "position": row_number().over(range_window),
            "leads": ~col("content").eqNullSafe(lag("content").over(range_window)),
        }
    )
    return ranked.select(
        *("row", "doc_id", "range", "position", "leads"),
        sha2("content", 256).alias("text_sha256"),
        when(col("leads") & col("at_border"), col("content")).alias("content"),
    )


def _place(content: Column, doc_id: Column) -> Column:
    """Build a row's salted range key as a fixed-width hexadecimal string.

    The key does not depend on row order within a partition, so it is stable across task retries.
    """
    return concat(
        rpad(F.hex(substring(content, 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"),
        lpad(F.hex(xxhash64(content)), 16, "0"),
        lpad(F.hex(xxhash64(doc_id, spark_partition_id())), 16, "0"),
    )


def _sample_range_bounds(range_keys: DataFrame, n_ranges: int) -> Column:
    """Return a constant array of range boundaries, estimated from a fixed-size sample per range."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * n_ranges / max(range_keys.count(), 1))
    sample = sorted(key for (key,) in range_keys.sample(fraction, seed=0).collect())
    split_points = [
        sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample
    ]
    return split(lit(",".join(["", *split_points, "~"])), ",")


def _find_range(range_key: Column, bounds: Column, n_ranges: int) -> Column:
    """Find a key's range by binary search, and flag whether a boundary shares its content key."""
    strides = array(
        *(lit(2**power) for power in reversed(range(n_ranges.bit_length())))
    )
    range_index = aggregate(
        strides,
        lit(0),
        lambda low, stride: low
        + when(get(bounds, low + stride) <= range_key, stride).otherwise(0),
    )

    def build_assignment(index: Column) -> Column:
        content_key = substring(range_key, 1, _CONTENT_KEY_DIGITS)
        at_border = bounds[index].startswith(content_key) | bounds[
            index + 1
        ].startswith(content_key)
        return struct(index.alias("range"), at_border.alias("at_border"))

    return let_bind(range_index, build_assignment)


def _summarize_runs(rows: DataFrame) -> DataFrame:
    """Add each run's first id and size to its rows, computed within the range."""
    cumulative_window = Window.partitionBy("range").orderBy("position")
    run_start = F.max(when(col("leads"), col("position"))).over(cumulative_window)
    run_window = Window.partitionBy("range", "run")
    return (
        rows.drop("row")
        .withColumn("run", run_start)
        .withColumns(
            {
                "keep_id": F.max(when(col("leads"), col("doc_id"))).over(run_window),
                "group_size": count("*").over(run_window),
            }
        )
    )


def _merge_boundary_runs(runs: DataFrame, keep: KeepPolicy) -> DataFrame:
    """Merge runs with equal content across ranges. At most two runs per range are broadcast.

    If the id to keep starts a run in several ranges, the row in the first of those ranges is kept.
    """
    id_agg = {"smallest": F.min, "largest": F.max}[keep]
    candidate_runs = F.filter(
        "parts", lambda run: run["keep_id"].eqNullSafe(col("united_id"))
    )
    merged_runs = (
        runs.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(
            id_agg("keep_id").alias("united_id"),
            F.sum("group_size").alias("united_size"),
            collect_list(struct("range", "run", "keep_id")).alias("parts"),
        )
        .withColumn("keep_range", array_min(candidate_runs["range"]))
        .select("united_id", "united_size", "keep_range", inline("parts"))
        .drop("keep_id")
    )
    return runs.join(broadcast(merged_runs), ["range", "run"], "left").withColumns(
        {
            "keep_id": coalesce("united_id", "keep_id"),
            "group_size": coalesce("united_size", "group_size"),
            "kept": col("leads") & (col("range") == coalesce("keep_range", "range")),
        }
    )
