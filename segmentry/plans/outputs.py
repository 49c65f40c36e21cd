"""Output writers shared by several jobs."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, when

from segmentry.functions.columns import quote_identifiers
from segmentry.operators.splitting import SPLIT, Splits, separate_splits, split_shapes
from segmentry.sources.literal import literal_table
from segmentry.sources.store import Target

_SHAPES_SCHEMA = f"{SPLIT} string, n_rows bigint, n_columns int"


def write_splits(target: Target, split_df: DataFrame) -> DataFrame:
    """Write the three splits to ``splits`` and their row and column counts to ``split_shapes``.

    A single write produces the ``split=train``, ``split=validate`` and ``split=test`` partitions,
    so they take one pass and always come from the same run. Returns a scan of all three.
    """
    observation = Observation()
    count_exprs = (
        count(when(col(SPLIT) == name, 1)).alias(name) for name in Splits._fields
    )
    written_df = target.write(
        "splits", split_df.observe(observation, *count_exprs), partition_by=[SPLIT]
    )
    shapes = [
        (name, n_rows, len(split_df.columns) - 1)
        for name, n_rows in observation.get.items()
    ]
    target.write("split_shapes", literal_table(target.spark, shapes, _SHAPES_SCHEMA))
    return written_df.select(*quote_identifiers(split_df.columns))


def write_train_only(target: Target, split_df: DataFrame) -> None:
    """Write only the train rows to ``train``, and the shapes of all splits to ``split_shapes``."""
    target.write_all(
        train=separate_splits(split_df).train, split_shapes=split_shapes(split_df)
    )
