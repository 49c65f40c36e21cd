"""Binned counts for histograms and scatter plots, computed over the full DataFrame."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, least, try_divide

from segmentry.functions.columns import (
    number_sql,
    quote_identifier,
    quote_identifiers,
    value_sql,
)
from segmentry.functions.scalars import constant_array
from segmentry.operators.aggregates import count_with_zero_fill
from segmentry.operators.profile import compute_moments
from segmentry.operators.projection import unpivot_numeric
from segmentry.operators.quantiles import quantiles
from segmentry.session import run_concurrently
from segmentry.sources.literal import range_table

# Bin indices are 32-bit integers.
MAX_BINS = 2**31 - 1


@dataclass(frozen=True)
class Bins:
    """Equal-width bins. Each is half-open, ``[lower, upper)``, except the last, which is closed."""

    low: float
    high: float
    count: int

    def __post_init__(self) -> None:
        if self.count > MAX_BINS:
            raise ValueError(
                f"{self.count:,} bins from {self.low} to {self.high} are too many to number; "
                "remove the extreme values or give a bin count"
            )

    @classmethod
    def spanning(cls, low: float, high: float, count: int) -> "Bins":
        """Create bins from ``low`` to ``high``, padding each side by 0.5 if they are equal."""
        if count < 1:
            raise ValueError(f"A histogram needs at least one bin, got {count}")
        return (
            cls(low - 0.5, high + 0.5, count) if low == high else cls(low, high, count)
        )


class _MultiSeriesBins:
    """Binning expressions for multiple series. Each row's ``column_no`` selects its bins."""

    def __init__(self, bins: Sequence[Bins | None]) -> None:
        specs = [None if entry is None else vars(entry) for entry in bins]
        spec_array = constant_array(
            specs, "struct<low: double, high: double, count: int>"
        )
        spec = spec_array[col("column_no")]
        self.low = spec["low"]
        self.span = spec["high"] - spec["low"]
        self.count = spec["count"]

    def bin(self, name: str) -> Column:
        position = try_divide((col(name) - self.low) * self.count, self.span)
        return least(floor(position), self.count - 1).cast("int")

    def edge(self, bin_index: Column) -> Column:
        return self.low + bin_index * self.span / self.count


def count_in_bins(df: DataFrame, series: Sequence[tuple[str, Bins]]) -> DataFrame:
    """Count rows per series and bin in a single scan, including empty bins.

    Each series is a ``(column name, bins)`` pair, and ``column_no`` is its index in ``series``.
    """
    names = [name for name, _ in series]
    series_bins = _MultiSeriesBins([bins for _, bins in series])
    binned_df = unpivot_numeric(df, names).select(
        "column_no", series_bins.bin("value").alias("bin")
    )

    max_bin_count = max((bins.count for _, bins in series), default=0)
    all_bins_df = (
        range_table(df.sparkSession, max_bin_count, "bin")
        .withColumn("column_no", explode(constant_array(range(len(series)), "int")))
        .filter(col("bin") < series_bins.count)
    )
    return count_with_zero_fill(binned_df, all_bins_df).select(
        "column_no",
        constant_array(names, "string")[col("column_no")].alias("column_name"),
        "bin",
        series_bins.edge(col("bin")).alias("lower_edge"),
        series_bins.edge(col("bin") + 1).alias("upper_edge"),
        "n_rows",
    )


def histograms(df: DataFrame, bin_counts: Mapping[str, int]) -> DataFrame:
    """Compute a histogram of each column from its min to its max, skipping all-null columns."""
    series = [
        (name, Bins.spanning(stats.low, stats.high, bin_counts[name]))
        for name, stats in compute_moments(df, list(bin_counts)).items()
        if stats.n_values
    ]
    return count_in_bins(df, series).drop("column_no")


def automatic_bins(df: DataFrame, names: Sequence[str]) -> Bins | None:
    """Choose bins for the columns' pooled values, or return ``None`` if there are no values.

    Uses the smaller of the Sturges and Freedman-Diaconis bin widths, or Sturges if the IQR is zero.
    """
    pooled_df = unpivot_numeric(df, names)
    n, (low, q1, q3, high) = quantiles(pooled_df, ["value"], [0, 0.25, 0.75, 1])[
        "value"
    ]
    if n == 0:
        return None
    if low == high:
        return Bins.spanning(low, high, 1)
    width = (high - low) / (math.log2(n) + 1)
    if q3 > q1:
        width = min(width, 2 * (q3 - q1) / n ** (1 / 3))
    return Bins(low, high, math.ceil((high - low) / width))


def faceted_histogram(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute one histogram per column, labelled by ``variable``, using shared automatic bins."""
    bins = automatic_bins(df, names)
    counts_df = count_in_bins(df, [(name, bins) for name in names] if bins else [])
    return counts_df.drop("column_no").withColumnRenamed("column_name", "variable")


def log10_positive_values(df: DataFrame, name: str) -> DataFrame:
    """Return the base-10 logarithm of a column's positive values as ``log_value``."""
    value = number_sql(df, name)
    return df.filter(f"{quote_identifier(name)} > 0 AND {value} > 0").selectExpr(
        f"log10({value}) AS log_value"
    )


def log_histogram(df: DataFrame, name: str, bin_count: int | None = None) -> DataFrame:
    """Compute a log-scale histogram, using automatic bins unless ``bin_count`` is given.

    Bin edges are in the column's original units. Every row also includes ``n_nonpositive`` and
    ``n_missing``, the counts of values that cannot be plotted on a log scale.
    """
    log_df = log10_positive_values(df, name)
    value = number_sql(df, name)
    counts_df, (n_nonpositive, n_missing) = run_concurrently(
        df.sparkSession,
        lambda: (
            faceted_histogram(log_df, ["log_value"])
            if bin_count is None
            else histograms(log_df, {"log_value": bin_count})
        ),
        df.selectExpr(f"count_if({value} <= 0)", f"count_if({value} IS NULL)").first,
    )
    return counts_df.selectExpr(
        "bin",
        "pow(10, lower_edge) AS lower_edge",
        "pow(10, upper_edge) AS upper_edge",
        "n_rows",
        f"{n_nonpositive}L AS n_nonpositive",
        f"{n_missing}L AS n_missing",
    )


def scaling_histograms(
    df: DataFrame, names: Sequence[str], bin_count: int = 10
) -> DataFrame:
    """Compute shared-axis histograms before (``raw``) and after (``scaled``) min-max scaling.

    The scaled stage bins the original values, so rounding cannot move a value across a bin edge.
    """
    ranges = {
        name: (m.low, m.high)
        for name, m in compute_moments(df, names).items()
        if m.n_values
    }
    all_bounds = [bound for bounds in ranges.values() for bound in bounds]

    def make_bins(low: float, high: float) -> Bins:
        return Bins.spanning(low, high if high > low else low + 1, bin_count)

    raw_series = [
        (name, make_bins(min(all_bounds), max(all_bounds))) for name in ranges
    ]
    scaled_series = [(name, make_bins(*bounds)) for name, bounds in ranges.items()]
    is_raw = f"column_no < {len(raw_series)}"
    return count_in_bins(df, raw_series + scaled_series).selectExpr(
        f"IF({is_raw}, 'raw', 'scaled') AS stage",
        "column_name",
        "bin",
        f"IF({is_raw}, lower_edge, bin / {bin_count}) AS lower_edge",
        f"IF({is_raw}, upper_edge, (bin + 1) / {bin_count}) AS upper_edge",
        "n_rows",
    )


def scatter_grid(
    df: DataFrame,
    x_names: Sequence[str],
    y_name: str,
    by: Sequence[str] = (),
    bin_count: int = 50,
) -> DataFrame:
    """Compute 2D histograms of ``y_name`` against each of ``x_names`` for binned scatter plots.

    Returns ``n_rows`` per non-empty grid cell. Each plot's axes span its non-null (x, y) pairs and
    are shared by the groups in ``by``, which represent colours or facets. A null grouping key
    forms its own group.
    """
    pairs_df = df.selectExpr(
        *(f"{value_sql(df, key)} AS {quote_identifier(key)}" for key in by),
        f"posexplode(array({', '.join(number_sql(df, name) for name in x_names)})) AS (column_no, _x)",
        f"{number_sql(df, y_name)} AS _y",
    ).filter("_x IS NOT NULL AND _y IS NOT NULL")
    ranges_df = pairs_df.groupBy("column_no").agg(
        F.min("_x"), F.max("_x"), F.min("_y"), F.max("_y")
    )
    x_bins = [None] * len(x_names)
    y_bins = [None] * len(x_names)
    for column_no, x_low, x_high, y_low, y_high in ranges_df.collect():
        x_bins[column_no] = Bins.spanning(x_low, x_high, bin_count)
        y_bins[column_no] = Bins.spanning(y_low, y_high, bin_count)

    x_axes = _MultiSeriesBins(x_bins)
    y_axes = _MultiSeriesBins(y_bins)
    grouped = pairs_df.groupBy(
        "column_no",
        *quote_identifiers(by),
        x_axes.bin("_x").alias("x_bin"),
        y_axes.bin("_y").alias("y_bin"),
    )
    return grouped.agg(F.count("*").alias("n_rows")).select(
        constant_array(x_names, "string")[col("column_no")].alias("measure"),
        *quote_identifiers(by),
        "x_bin",
        "y_bin",
        x_axes.edge(col("x_bin")).alias("x_lower"),
        y_axes.edge(col("y_bin")).alias("y_lower"),
        "n_rows",
    )
