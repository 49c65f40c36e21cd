"""Nearest-centre assignment for one or more sets of centres in a single pass."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, inline_outer, lit

from segmentry.functions.columns import number_sql, quote_identifiers
from segmentry.functions.scalars import constant_array

ASSIGNMENT_COLUMNS = ("_candidate", "_cluster", "_distance")


class Candidate(NamedTuple):
    """A set of centres and the index of the group it applies to."""

    group: int
    centres: np.ndarray


def assign(
    df: DataFrame,
    features: Sequence[str],
    candidates: Sequence[Candidate],
    group: Column | None = None,
) -> DataFrame:
    """Assign each row to its nearest centre, emitting one row per candidate for its group.

    All rows are in group 0 unless ``group`` is given. Adds ``_candidate`` (an index into
    ``candidates``), ``_cluster`` (the lowest index on a tie) and the squared ``_distance``. The
    last two are null if the row has a missing feature or no candidate.

    The centres are passed as a single constant instead of being inlined in the expression. This
    keeps the generated code small for any number of candidates and reusable across iterations.
    """
    k = max([1, *(len(centres) for _, centres in candidates)])
    point_cols = [f"_x{j}" for j in range(len(features))]
    centre_cols = [[f"_c{i}{x}" for x in point_cols] for i in range(k)]
    field_names = [name for cols in centre_cols for name in cols]

    candidates_by_group = [
        [] for _ in range(max((group_id for group_id, _ in candidates), default=0) + 1)
    ]
    for index, (group_id, centres) in enumerate(candidates):
        coordinates = dict(zip(field_names, np.ravel(centres).tolist()))
        candidates_by_group[group_id].append({"_candidate": index, **coordinates})
    struct_type = f"struct<_candidate: int, {', '.join(f'{name}: double' for name in field_names)}>"
    row_candidates = get(
        constant_array(candidates_by_group, f"array<{struct_type}>"),
        lit(0) if group is None else group,
    )

    # Candidates with fewer than k centres are padded with nulls, which least() ignores.
    passthrough_cols = [*quote_identifiers(df.columns), "_candidate"]
    distance_exprs = [
        f"{squared_distance_sql(point_cols, cols)} AS _d{i}"
        for i, cols in enumerate(centre_cols)
    ]
    min_distance_expr = (
        f"least({', '.join(f'_d{i}' for i in range(k))}, NULL) AS _distance"
    )
    cluster_expr = f"CASE _distance {' '.join(f'WHEN _d{i} THEN {i}' for i in range(k))} END AS _cluster"
    feature_exprs = [
        expr(f"{number_sql(df, name)} AS {x}") for name, x in zip(features, point_cols)
    ]
    return (
        df.select("*", *feature_exprs, inline_outer(row_candidates))
        .selectExpr(*passthrough_cols, *distance_exprs)
        .selectExpr("*", min_distance_expr)
        .selectExpr(*passthrough_cols, cluster_expr, "_distance")
    )


def squared_distance_sql(point: Iterable[str], centre: Iterable[str]) -> str:
    """Build SQL for the squared Euclidean distance between two lists of coordinate expressions."""
    return " + ".join(
        f"({x} - {c}) * ({x} - {c})" for x, c in zip(point, centre, strict=True)
    )
