"""Min-max scaling and z-score standardization. Fit on the training set, then apply to every split.

Values outside the fitted range are not clipped and missing values stay missing. A constant column
uses a scale of 1, so it maps to 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from segmentry.functions.columns import double, as_double
from segmentry.operators.profile import compute_moments
from segmentry.sources.literal import literal_table


@dataclass(frozen=True)
class MinMaxScaler:
    """Scaler that maps each column's fitted minimum to 0 and its fitted maximum to 1."""

    lows: dict[str, float | None]
    highs: dict[str, float | None]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Scale the columns, replacing them or, if ``suffix`` is given, adding new ones."""
        non_null_lows = {
            name: low for name, low in self.lows.items() if low is not None
        }
        ranges = {name: self.highs[name] - low for name, low in non_null_lows.items()}
        return _rescale(df, self.lows, ranges, suffix)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the fitted minimum and maximum of each column."""
        rows = [(name, low, self.highs[name]) for name, low in self.lows.items()]
        return literal_table(
            spark, rows, "column_name string, min_value double, max_value double"
        )


@dataclass(frozen=True)
class StandardScaler:
    """Scaler that standardizes each column by its fitted mean and population standard deviation."""

    means: dict[str, float | None]
    stds: dict[str, float | None]

    def transform(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Standardize the columns, replacing them or, if ``suffix`` is given, adding new ones."""
        return _rescale(df, self.means, self.stds, suffix)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return the fitted mean and standard deviation of each column."""
        rows = [(name, mean, self.stds[name]) for name, mean in self.means.items()]
        return literal_table(spark, rows, "column_name string, mean double, std double")


def fit_min_max(df: DataFrame, names: Sequence[str]) -> MinMaxScaler:
    """Fit a ``MinMaxScaler`` on the named columns in a single pass."""
    moments = compute_moments(df, names)
    return MinMaxScaler(
        {name: moments[name].low for name in names},
        {name: moments[name].high for name in names},
    )


def fit_standard(df: DataFrame, names: Sequence[str]) -> StandardScaler:
    """Fit a ``StandardScaler`` on the named columns in a single pass."""
    moments = compute_moments(df, names)
    return StandardScaler(
        {name: moments[name].mean for name in names},
        {name: moments[name].population_std for name in names},
    )


def _rescale(
    df: DataFrame,
    offsets: dict[str, float | None],
    scales: dict[str, float | None],
    suffix: str,
) -> DataFrame:
    scaled_columns = {
        name
        + suffix: (as_double(df, name) - double(offset)) / (scales.get(name) or 1.0)
        for name, offset in offsets.items()
    }
    return df.withColumns(scaled_columns)
