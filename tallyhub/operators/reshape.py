"""Lists per group and cross-tabs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_list(item: str, order_by: Sequence[str], sep: str = ", ") -> Column:
    """Aggregate: the group's ``item`` values as text joined by ``sep``.

    Ordered by ``order_by`` (ascending), so the text is the same whatever the
    partitioning.  No leading or trailing separator.
    """
    order = ", ".join(order_by)
    return F.expr(f"listagg(cast({item} AS STRING), '{sep}') WITHIN GROUP (ORDER BY {order})")


def pivot_counts(
    df: DataFrame, row: str | Sequence[str], column: str, values: Sequence, measure: str, prefix: str
) -> DataFrame:
    """One column per value of ``column`` holding the summed ``measure``; 0 when absent.

    The values are passed explicitly, so Spark needs no extra job to discover
    them, and every output column exists even when a value never occurs.
    """
    rows = [row] if isinstance(row, str) else list(row)
    out = df.groupBy(*rows).pivot(column, list(values)).agg(F.sum(measure))
    for v in values:
        out = out.withColumnRenamed(str(v), f"{prefix}{v}")
    names = [f"{prefix}{v}" for v in values]
    return out.select(*rows, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])
