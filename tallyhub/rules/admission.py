"""Per-key quotas: how many distinct items a key (a ticket) may hold.

A quota decision looks sequential (admit until full), but it has a closed
form: once a key is full it stays full, so the new items admitted for a key
are exactly the first ``limit - held`` distinct new items in arrival order.
That is a row-number per key over the first appearance of each item, with a
literal bound, which Catalyst limits per task before the shuffle; no Python
runs and a key holding a third of all rows forwards at most ``limit`` rows
per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.operators.joins import null_safe_on


def _flag_pairs(df: DataFrame, pairs: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    marks = pairs.select(*keys).dropDuplicates().withColumn(flag, F.lit(True))
    renamed = marks.select(*[F.col(k).alias(f"_m_{k}") for k in keys], flag)
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(renamed[f"_m_{k}"])
        cond = c if cond is None else cond & c
    return (
        df.join(renamed, cond, "left")
        .drop(*[f"_m_{k}" for k in keys])
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    )


def quota_admission(
    batch: DataFrame,
    held: DataFrame | None,
    key: str,
    item: str,
    order_by: Sequence[Column | str],
    limit: int,
    out_col: str = "admitted",
) -> DataFrame:
    """Decide every row of ``batch``: admitted while its key holds fewer than
    ``limit`` distinct items.

    ``held`` lists (key, item) pairs already stored; they count toward the
    limit.  Items are taken in order of their first row in ``order_by``, ties
    broken by ``item``.  A row whose item is already held or admitted for its
    key is admitted without using a slot.  A NULL key forms its own group.
    """
    pair = [key, item]
    if held is None:
        held_pairs = batch.sparkSession.createDataFrame([], batch.select(*pair).schema)
    else:
        held_pairs = held.select(*pair).dropDuplicates()
    held_count = held_pairs.groupBy(key).agg(F.count(F.lit(1)).alias("_held"))

    firsts = batch.groupBy(*pair).agg(F.min(F.struct(*order_by)).alias("_first"))
    new_items = firsts.join(held_pairs, null_safe_on(firsts, held_pairs, pair), "left_anti")
    slot = F.row_number().over(Window.partitionBy(key).orderBy("_first", item))
    ranked = new_items.withColumn("_slot", slot).where(F.col("_slot") <= F.lit(limit))
    hc = held_count.withColumnRenamed(key, "_hk")
    admitted_new = (
        ranked.join(hc, ranked[key].eqNullSafe(hc["_hk"]), "left")
        .where(F.col("_slot") <= F.lit(limit) - F.coalesce(F.col("_held"), F.lit(0)))
        .select(*pair)
    )
    flagged = _flag_pairs(batch, held_pairs, pair, "_was_held")
    flagged = _flag_pairs(flagged, admitted_new, pair, "_new_ok")
    return flagged.withColumn(out_col, F.col("_was_held") | F.col("_new_ok")).drop(
        "_was_held", "_new_ok"
    )


def bag_quota_admission(
    events: DataFrame, cutoff: str = "2024-07-01 00:00:00", limit: int = 3
) -> DataFrame:
    """Inbound bags from ``cutoff`` on, admitted until each ticket holds ``limit``.

    Inbound bags before ``cutoff`` are the stored state.  The batch is the
    distinct inbound rows from ``cutoff`` on, taken per ticket in order of
    event time, then bag id.
    """
    at = F.lit(cutoff).cast("timestamp_ntz")
    inbound = events.where(F.col("stage") == "inbound")
    held = inbound.where(F.col("event_time") < at).select("ticket_id", "luggage_id")
    batch = inbound.where(F.col("event_time") >= at).dropDuplicates()
    decided = quota_admission(batch, held, "ticket_id", "luggage_id", ["event_time"], limit)
    return decided


def bag_limit_check(events: DataFrame, limit: int = 3) -> DataFrame:
    """Tickets whose distinct checked bags exceed ``limit``."""
    return (
        events.where(
            (F.col("stage") == "checkin") & (F.col("op") == "I") & F.col("ticket_id").isNotNull()
        )
        .groupBy("ticket_id")
        .agg(F.count_distinct("luggage_id").alias("bags"))
        .where(F.col("bags") > limit)
    )


def admit_inbound_bags(
    decided: DataFrame, target: str, quarantine: str | None = None, on_error: str = "quarantine"
) -> DataFrame:
    """Store quota decisions: admitted rows are appended to ``target``.

    ``on_error='quarantine'`` appends rejected rows to ``quarantine``;
    ``'fail'`` raises :class:`~tallyhub.rules.loads.BatchRejected` and writes
    nothing when any row is rejected.  The decisions are checkpointed first, so
    both tables come from one evaluation; they are returned.
    """
    from tallyhub.rules.loads import BatchRejected
    from tallyhub.session import shared_dir

    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    shared_dir(decided.sparkSession)
    decided = decided.checkpoint(eager=True)
    rejected = decided.where(~F.col("admitted"))
    if on_error == "fail" and not rejected.isEmpty():
        raise BatchRejected("inbound batch holds bags over the ticket limit")
    decided.where(F.col("admitted")).drop("admitted").write.mode("append").parquet(target)
    if on_error == "quarantine" and quarantine is not None:
        rejected.drop("admitted").write.mode("append").parquet(quarantine)
    return decided
