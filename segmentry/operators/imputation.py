"""Missing value imputation using a constant, mean, median or mode."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from segmentry.functions.columns import nan_to_null
from segmentry.operators.aggregates import frequencies
from segmentry.operators.profile import count_non_null, compute_moments
from segmentry.operators.quantiles import quantiles
from segmentry.session import run_concurrently
from segmentry.sources.literal import literal_table


@dataclass(frozen=True)
class Imputer:
    """A fitted imputer with each column's fill value, method and missing count at fit time."""

    fills: dict[str, Any]
    methods: dict[str, str]
    n_gaps: dict[str, int]

    def transform(self, df: DataFrame) -> DataFrame:
        """Impute missing values. Columns filled with a mean, median or float are cast to double."""
        imputed_columns = {}
        for name, fill_value in self.fills.items():
            value = nan_to_null(df, name)
            needs_double = self.methods[name] in ("mean", "median") or isinstance(
                fill_value, float
            )
            data_type = "double" if needs_double else df.schema[name].dataType
            imputed_columns[name] = coalesce(
                value.cast(data_type), lit(fill_value).cast(data_type)
            )
        return df.withColumns(imputed_columns)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each column's method, fill value as a string, and fill count in the fitted data."""
        rows = [
            (
                (name, self.methods[name], None, 0)
                if fill_value is None
                else (name, self.methods[name], str(fill_value), self.n_gaps[name])
            )
            for name, fill_value in self.fills.items()
        ]
        schema = "column_name string, method string, fill_value string, n_filled bigint"
        return literal_table(spark, rows, schema)


def fit_imputer(
    df: DataFrame,
    *,
    constant: Mapping[str, Any] | None = None,
    mean: Sequence[str] = (),
    median: Sequence[str] = (),
    mode: Sequence[str] = (),
) -> Imputer:
    """Fit an imputer, computing each statistic from the full column.

    Medians are exact, and ties for the mode are broken by the smallest value. An all-null column
    has no statistic and is left unfilled.
    """
    constant = dict(constant or {})
    names = [*constant, *mean, *median, *mode]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise ValueError(f"Choose one way to fill each of {duplicates}")
    (n_rows, n_values), means, medians, modes = run_concurrently(
        df.sparkSession,
        lambda: count_non_null(df, list(constant)),
        lambda: compute_moments(df, mean),
        lambda: quantiles(df, median, [0.5]),
        lambda: frequencies(df, mode),
    )
    n_values |= {
        name: stats.n_values for name, stats in (means | medians | modes).items()
    }
    fills_by_method = {
        "constant": constant,
        "mean": {name: stats.mean for name, stats in means.items()},
        "median": {name: stats.values[0] for name, stats in medians.items()},
        "mode": {name: stats.top_value for name, stats in modes.items()},
    }
    return Imputer(
        fills={
            name: value
            for fills in fills_by_method.values()
            for name, value in fills.items()
        },
        methods={
            name: method for method, fills in fills_by_method.items() for name in fills
        },
        n_gaps={name: n_rows - n_values[name] for name in names},
    )
