"""Gaussian kernel density estimation (KDE) over a full DataFrame.

Evaluating every value's kernel at every grid point would require a cross join with the grid.
Instead, values are aggregated into cells much narrower than the bandwidth, as in the fast Gauss
transform (Greengard and Strain, 1991). Let ``u`` and ``z`` be the offsets of a value and a grid
point from the cell centre, both in bandwidths. Then

    exp(-(z - u)² / 2) = exp(-z² / 2) · Σ_j z^j / j! · u^j exp(-u² / 2)

so each cell only needs the sums of ``u^j exp(-u² / 2)``. The series converges quickly, and
precision depends on the number of terms rather than on the binning.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from segmentry.functions.columns import double_sql
from segmentry.operators.profile import compute_moments
from segmentry.operators.projection import unpivot_numeric, union_tables
from segmentry.sources.literal import literal_table, range_table

# Densities below this threshold are close to underflow and are reported as zero.
MIN_DENSITY = 1e-300

_CELLS_PER_BANDWIDTH = 32
# Beyond this many bandwidths, the kernel underflows to zero in double precision.
_KERNEL_CUTOFF = 40
# 14 terms give a relative error of 1e-14 even at the kernel cutoff. 3 terms keep the error within
# 0.1% of the peak density.
_EXACT_TERMS, _ROUGH_TERMS = 14, 3

_DENSITY_SCHEMA = (
    "point_no int, grid_value double, density double, bandwidth double, n_values bigint"
)


def kernel_density(
    df: DataFrame, name: str, n_points: int = 200, *, exact: bool = True
) -> DataFrame:
    """Estimate a column's density at evenly spaced points between its min and max.

    The bandwidth follows Scott's rule: the sample standard deviation times ``n ** -0.2``. Returns
    an empty DataFrame if the column has fewer than two distinct values.
    """
    if n_points < 2:
        raise ValueError(f"A curve needs at least two points, got {n_points}")
    spark = df.sparkSession
    stats = compute_moments(df, [name])[name]
    if stats.low == stats.high:
        return literal_table(spark, [], _DENSITY_SCHEMA)
    bandwidth = stats.sample_std * stats.n_values**-0.2
    step = (stats.high - stats.low) / (n_points - 1)

    n_terms = _EXACT_TERMS if exact else _ROUGH_TERMS
    position_sql = (
        f"(value - {double_sql(stats.low)}) / {double_sql(bandwidth)} AS position"
    )
    cells_df = _cell_sums(unpivot_numeric(df, [name]).selectExpr(position_sql), n_terms)
    contributions_df = _kernel_contributions(
        cells_df, n_terms, n_points, step / bandwidth, bandwidth
    )
    density_df = (
        union_tables(contributions_df, range_table(spark, n_points, "point_no"))
        .groupBy("point_no")
        .agg(expr(f"coalesce(sum(height), 0) / {stats.n_values} AS height"))
    )
    grid_value_sql = f"{double_sql(stats.low)} + point_no * {double_sql(step)}"
    return density_df.selectExpr(
        "point_no",
        f"IF(point_no = {n_points - 1}, {double_sql(stats.high)}, {grid_value_sql}) AS grid_value",
        f"IF(height < {MIN_DENSITY}D, 0D, height) AS density",
        f"{double_sql(bandwidth)} AS bandwidth",
        f"{stats.n_values}L AS n_values",
    )


def _cell_sums(positions_df: DataFrame, n_terms: int) -> DataFrame:
    """Compute the ``centre`` and series sums (``sum_0``, ``sum_1``, ...) of each non-empty cell."""
    centre_sql = f"cell / {_CELLS_PER_BANDWIDTH}"
    weighted_df = (
        positions_df.selectExpr(
            "position", f"floor(position * {_CELLS_PER_BANDWIDTH} + 0.5D) AS cell"
        )
        .selectExpr("cell", f"position - {centre_sql} AS u")
        .selectExpr("*", "exp(-u * u / 2) AS weight")
    )
    sum_exprs = [expr(f"sum(weight{' * u' * j}) AS sum_{j}") for j in range(n_terms)]
    return weighted_df.groupBy("cell").agg(expr(f"{centre_sql} AS centre"), *sum_exprs)


def _kernel_contributions(
    cells_df: DataFrame, n_terms: int, n_points: int, step: float, bandwidth: float
) -> DataFrame:
    """Compute each cell's contribution to every grid point within the kernel cutoff.

    ``step`` is the grid spacing in bandwidths.
    """
    step_sql = double_sql(step)
    first_point_sql = (
        f"int(greatest(ceil((centre - {_KERNEL_CUTOFF}) / {step_sql}), 0))"
    )
    last_point_sql = (
        f"int(least(floor((centre + {_KERNEL_CUTOFF}) / {step_sql}), {n_points - 1}))"
    )
    exploded_df = (
        cells_df.filter(f"{first_point_sql} <= {last_point_sql}")
        .selectExpr(
            "*", f"explode(sequence({first_point_sql}, {last_point_sql})) AS point_no"
        )
        .selectExpr("*", f"point_no * {step_sql} - centre AS z")
    )
    series_sql = f"sum_{n_terms - 1}"
    for j in reversed(range(1, n_terms)):
        series_sql = f"sum_{j - 1} + z / {j} * ({series_sql})"
    log_norm_sql = double_sql(math.log(bandwidth * math.sqrt(2 * math.pi)))
    return exploded_df.selectExpr(
        "point_no", f"exp(-z * z / 2 - {log_norm_sql}) * ({series_sql}) AS height"
    )
