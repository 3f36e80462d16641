"""Tie-preserving ranks and top-k selections.

``dense_rank`` keeps ties: equal values share a rank and ranks have no gaps, so
a top-k selection can return more than k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.operators.ids import consecutive_ids
from tallyhub.operators.joins import join_null_safe


def _order(measure: str, descending: bool):
    c = F.col(measure)
    return c.desc_nulls_last() if descending else c.asc_nulls_last()


def top_k_with_ties(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    k: int,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows holding one of the ``k`` best distinct values of ``measure`` per group.

    The rank filter on a literal ``k`` lets Catalyst insert a group limit before
    the shuffle, so each map task forwards only its own top ``k`` ranks per group
    and a hot group does not pull all of its rows into one task.
    """
    w = Window.partitionBy(*by).orderBy(_order(measure, descending))
    return df.withColumn(rank_col, F.dense_rank().over(w)).filter(F.col(rank_col) <= F.lit(k))


def dense_rank_by_value(
    df: DataFrame,
    by: Sequence[str],
    measure: str,
    descending: bool = True,
    rank_col: str = "rank",
) -> DataFrame:
    """Add the dense rank of ``measure`` within ``by`` to every row.

    A dense rank depends only on the distinct values in a group, so the window
    runs over the distinct ``(by, measure)`` pairs and the rank is joined back.
    With few distinct values (counts, for instance) the window input is tiny
    even when a group, or the whole table, holds billions of rows; with an empty
    ``by`` this is a global rank that never sorts the full input in one task.
    """
    keys = [*by, measure]
    values = df.select(*keys).dropDuplicates()
    w = Window.partitionBy(*by).orderBy(_order(measure, descending)) if by else Window.orderBy(
        _order(measure, descending)
    )
    ranked = values.withColumn(rank_col, F.dense_rank().over(w))
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(ranked[k])
        cond = c if cond is None else cond & c
    return df.join(ranked, cond, "inner").select(df["*"], ranked[rank_col])


def dense_rank_of_many_values(
    df: DataFrame, by: Sequence[str], measure: str, descending: bool = True, rank_col: str = "rank"
) -> DataFrame:
    """As :func:`dense_rank_by_value`, for groups with too many distinct values for one task.

    The distinct ``(by, measure)`` pairs are numbered in order over range
    partitions; a value's rank is its distance from its group's first number.
    """
    keys = [*by, measure]
    order = [F.col(c).asc_nulls_first() for c in by] + [_order(measure, descending)]
    numbered = consecutive_ids(df.select(*keys).dropDuplicates(), order, 0, "_number")
    starts = numbered.groupBy(*by).agg(F.min("_number").alias("_start"))
    rank = (F.col("_number") - F.col("_start") + 1).alias(rank_col)
    return join_null_safe(df, join_null_safe(numbered, starts, by).select(*keys, rank), keys)


def global_top_k_with_ties(
    df: DataFrame, measure: str, k: int, descending: bool = True, rank_col: str = "rank"
) -> DataFrame:
    """Rows whose ``measure`` is among the ``k`` best distinct values overall.

    The ``k`` best distinct values come from a distributed top-k (at most ``k``
    rows reach the final task); that k-row table is broadcast, a proven bound,
    and joined back to select all tied rows.
    """
    best = (
        df.select(measure)
        .where(F.col(measure).isNotNull())
        .dropDuplicates()
        .orderBy(_order(measure, descending))
        .limit(k)
    )
    ranked = best.withColumn(rank_col, F.dense_rank().over(Window.orderBy(_order(measure, descending))))
    return df.join(F.broadcast(ranked), measure, "inner")
