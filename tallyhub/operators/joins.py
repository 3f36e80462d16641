"""Join helpers: membership flags and null-safe keys.

Broadcasts are left to Spark: the planner's size estimate and adaptive
execution's runtime statistics pick a broadcast for small sides and fall
back to a shuffled join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition equating ``keys`` with NULL equal to NULL."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def anti_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``keys`` (NULL equals NULL)."""
    r = right.select(*keys)
    return left.join(r, null_safe_on(left, r, keys), "left_anti")


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Add the columns of ``right`` to ``left`` where ``keys`` are equal (NULL equals NULL)."""
    r = right.withColumnsRenamed({k: f"_of_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    return left.join(r, cond, how).drop(*(f"_of_{k}" for k in keys))


def flag_members(
    df: DataFrame, keys: DataFrame, on: str | Sequence[str], flag: str
) -> DataFrame:
    """Add boolean ``flag``: true when the row's ``on`` value occurs in ``keys``.

    ``keys`` is reduced to its distinct values first, so a repeated parent key
    cannot multiply the rows of ``df``.  NULL keys are never members.
    """
    cols = [on] if isinstance(on, str) else list(on)
    marks = keys.select(*cols).dropDuplicates().withColumn(flag, F.lit(True))
    return df.join(marks, cols, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# Bits of the filter below: a broadcast of at most 262,144 small rows.
FILTER_BITS = 1 << 24


def possible_members(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose ``on`` value may occur in ``keys``, told without a shuffle of ``rows``.

    Every key sets one bit of a filter of fixed size, which is broadcast.  All rows
    with a key of ``keys`` stay, and few others while the keys are much fewer
    than ``FILTER_BITS``.  Use it before a join that would move a large table for
    the sake of a small one.
    """
    place = F.pmod(F.xxhash64(on), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, CAST(_place % 64 AS INT))")
    bits = keys.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    placed = rows.withColumn("_place", place).withColumn("_word", F.expr("_place div 64")).withColumn("_bit", bit)
    hit = (placed["_word"] == bits["_word"]) & (F.col("_bit").bitwiseAND(F.col("_bits")) != 0)
    return placed.join(F.broadcast(bits), hit, "left_semi").drop("_place", "_word", "_bit")
