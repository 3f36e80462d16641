"""Load the whole airport database from its raw feeds.

Parents load before their children, and a child is checked against the parents
that were stored, so a rejected parent also rejects its children.  All tables
are published together at the end.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.functions.scalar import violations
from tallyhub.operators.joins import flag_members
from tallyhub.rules.loads import load_passengers, validated_load
from tallyhub.sources.published import publish

# What a record of each bag-handling stage must have: a value, or the id of a
# row stored in another table.
STAGE_NEEDS = {
    "checkin": {"ticket_id": "tickets", "staff_id": "staff", "weight": None},
    "sorting": {"luggage_id": "checkin", "staff_id": "staff", "station_no": None},
    "loading": {"luggage_id": "sorting", "staff_id": "staff"},
    "inbound": {"ticket_id": "tickets", "weight": None},
    "unclaimed": {"luggage_id": "inbound", "ticket_id": "tickets"},
}
FEEDS = ["runways", "staff", "flights", "passengers", "tickets"]


def check_needs(rows: DataFrame, needs: dict[str, str | None], stored: dict[str, DataFrame]) -> DataFrame:
    """Add ``violations``: missing values, and ids that name no row of their stored table."""
    checks = []
    for column, parent in needs.items():
        if parent is None:
            checks.append((f"{column}_missing", F.col(column).isNull()))
        else:
            rows = flag_members(rows, stored[parent], column, f"_known_{column}")
            checks.append((f"unknown_{column.removesuffix('_id').removesuffix('_no')}", ~F.col(f"_known_{column}")))
    if "op" in rows.columns:
        checks.append(("op_not_insert", ~F.col("op").eqNullSafe("I")))
    return rows.withColumn("violations", violations(*checks)).drop(*(f"_known_{c}" for c in needs))


def first_per_bag(records: DataFrame) -> DataFrame:
    """The earliest record of every bag; tasks drop the others before any move."""
    rest = [c for c in records.columns if c not in ("luggage_id", "event_time")]
    first = F.min(F.struct("event_time", *rest)).alias("first")
    return records.groupBy("luggage_id").agg(first).select("luggage_id", "first.*").select(records.columns)


def load_hub(feeds: dict[str, DataFrame], base: str, key: bytes | str) -> dict[str, list[str]]:
    """Load ``FEEDS`` and ``bag_events`` as ten tables under ``base`` and publish them.

    Bags have one table per stage, with one record per bag: the earliest that
    meets the stage's needs.  Further good records of a bag are repeats and are
    dropped; all rejected rows go to ``<table>_rejected`` with their reasons.
    Passports are encrypted with ``key`` before anything is written.
    """
    spark = feeds["runways"].sparkSession
    folder = f"{base}/loads/{uuid.uuid4().hex}"
    stored: dict[str, DataFrame] = {}
    folders: dict[str, list[str]] = {}

    def store(name: str, load) -> None:
        result = load(f"{folder}/{name}", f"{folder}/{name}_rejected")
        stored[name] = spark.read.parquet(result.target)
        folders[name] = [result.target]
        if result.rejected:
            folders[f"{name}_rejected"] = [result.quarantine]

    def checked(name: str, needs: dict[str, str | None]) -> None:
        store(name, lambda *paths: validated_load(check_needs(feeds[name], needs, stored), *paths))

    checked("runways", {})
    checked("staff", {})
    checked("flights", {"runway_no": "runways"})
    store("passengers", lambda *paths: load_passengers(feeds["passengers"], *paths, key))
    checked("tickets", {"passenger_id": "passengers", "flight_id": "flights"})
    events = feeds["bag_events"]
    for stage, needs in STAGE_NEEDS.items():
        records = check_needs(events.where(F.col("stage") == stage), needs, stored)
        store(stage, lambda *paths, records=records: validated_load(records, *paths, prepare=first_per_bag))
    strays = events.where(~F.coalesce(F.col("stage").isin(*STAGE_NEEDS), F.lit(False)))
    path = f"{folder}/bag_events_rejected"
    strays.withColumn("violations", F.array(F.lit("bad_stage"))).write.parquet(path)
    folders["bag_events_rejected"] = [path]
    publish(spark, base, folders)
    return folders
