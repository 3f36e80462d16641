"""Validated loads: check a batch, append the good rows, set the bad rows aside.

The checked batch is checkpointed to the shared folder before anything is
written, so the accepted and the quarantined rows come from one
materialisation and together are exactly the batch, even if executors are
lost in between.  ``on_error='fail'`` writes nothing when any row fails.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhub.functions.scalar import parse_typed_date, violations
from tallyhub.operators.joins import anti_join_null_safe, flag_members
from tallyhub.rules.checks import (
    PASSENGER_REQUIRED,
    key_checks,
    key_counts,
    not_null_checks,
    passenger_type_checks,
)
from tallyhub.rules.crypto import encrypt_column
from tallyhub.session import shared_dir
from tallyhub.sources.files import CORRUPT_COLUMN, bulk_import_csv
from tallyhub.sources.tables import TABLE_SCHEMAS

# Stages a bag-handling record may have.
BAG_STAGES = ["checkin", "sorting", "loading", "inbound", "unclaimed"]
# Required values per stage.
BAG_REQUIRED = {
    "ticket_id": ["checkin", "inbound", "unclaimed"],
    "staff_id": ["checkin", "sorting", "loading"],
    "weight": ["checkin", "inbound"],
}


class BatchRejected(RuntimeError):
    """A batch had rejected rows and the load ran with ``on_error='fail'``."""


@dataclass
class LoadResult:
    accepted: int
    rejected: int
    target: str
    quarantine: str | None


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing was written there yet."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def validated_load(
    checked: DataFrame,
    target: str,
    quarantine: str | None = None,
    on_error: str = "quarantine",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    partition_by: list[str] | None = None,
) -> LoadResult:
    """Append the rows of ``checked`` with an empty ``violations`` array to ``target``.

    ``prepare`` turns accepted rows into stored rows.  With
    ``on_error='quarantine'`` rejected rows and their violations are appended
    to ``quarantine``; with ``'fail'`` any rejection raises
    :class:`BatchRejected` before anything is stored.  All rows pass through the
    checkpoint folder as they are, so secrets must be encrypted beforehand.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    if on_error == "quarantine" and quarantine is None:
        raise ValueError("quarantine mode needs a quarantine path")
    shared_dir(checked.sparkSession)
    marked = checked.withColumn("_rejected", F.size("violations") > 0).checkpoint(eager=True)
    counts = marked.groupBy("_rejected").count().collect()
    rejected = sum(r["count"] for r in counts if r["_rejected"])
    accepted = sum(r["count"] for r in counts if not r["_rejected"])
    if on_error == "fail" and rejected:
        raise BatchRejected(f"{rejected} of {rejected + accepted} rows failed validation")
    good = marked.where(~F.col("_rejected")).drop("_rejected", "violations")
    if prepare is not None:
        good = prepare(good)
    writer = good.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    if rejected and quarantine is not None:
        bad = marked.where(F.col("_rejected")).drop("_rejected")
        bad.write.mode("append").parquet(quarantine)
    return LoadResult(accepted, rejected, target, quarantine)


# Passengers -----------------------------------------------------------------


def check_passenger_batch(batch: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Passenger rows with every load violation: type and length rules,
    missing required values (``<column>_missing``) and key rules on
    ``passenger_id`` (``null_key``, ``repeated_in_batch``, ``already_stored``)."""
    keyed = key_checks(batch, stored, "passenger_id")
    checks = (
        passenger_type_checks()
        + [(f"{c}_missing", cond) for c, cond in not_null_checks(PASSENGER_REQUIRED)]
        + [
            ("null_key", F.col("passenger_id").isNull()),
            ("repeated_in_batch", F.col("passenger_id").isNotNull() & (F.col("_key_count") > 1)),
            ("already_stored", F.col("_key_stored")),
        ]
    )
    return keyed.withColumn("violations", violations(*checks)).drop("_key_count", "_key_stored")


def load_passengers(
    batch: DataFrame, target: str, quarantine: str, key: bytes | str, on_error: str = "quarantine"
) -> LoadResult:
    """Validate a raw passenger batch, encrypt passports and append good rows."""
    spark = batch.sparkSession
    existing = read_if_exists(spark, target)
    stored = existing.select("passenger_id") if existing is not None else None
    # Encrypted before anything is written, intermediate copies included.
    checked = encrypt_column(check_passenger_batch(batch, stored), "passport_no", key, "passport_enc")
    return validated_load(
        checked, target, quarantine, on_error, prepare=lambda rows: rows.withColumn("dob", parse_typed_date("dob"))
    )


# Order lines -----------------------------------------------------------------

LINE_COLS = ["sales_order_id", "line_no", "product_id", "order_qty", "unit_price", "arrived_at"]


def check_order_line_batch(
    details: DataFrame, headers: DataFrame, products: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Distinct order lines not already stored, with their load violations."""
    lines = details.select(*LINE_COLS).dropDuplicates()
    if stored is not None:
        lines = anti_join_null_safe(lines, stored.select(*LINE_COLS), LINE_COLS)
    key = ["sales_order_id", "line_no"]
    lines = key_counts(lines, key)
    lines = flag_members(lines, headers.select("sales_order_id"), "sales_order_id", "_known_order")
    lines = flag_members(lines, products.select("product_id"), "product_id", "_known_product")
    if stored is not None:
        lines = flag_members(lines, stored.select(*key), key, "_key_stored")
    else:
        lines = lines.withColumn("_key_stored", F.lit(False))
    checks = [(f"{c}_missing", cond) for c, cond in not_null_checks(
        ["sales_order_id", "product_id", "order_qty", "unit_price"])] + [
        ("order_qty_not_positive", F.col("order_qty") <= 0),
        ("unknown_order", F.col("sales_order_id").isNotNull() & ~F.col("_known_order")),
        ("unknown_product", F.col("product_id").isNotNull() & ~F.col("_known_product")),
        ("duplicate_line", (F.col("_key_count") > 1) | F.col("_key_stored")),
    ]
    return lines.withColumn("violations", violations(*checks)).drop(
        "_known_order", "_known_product", "_key_count", "_key_stored"
    )


def load_order_lines(
    details: DataFrame, headers: DataFrame, products: DataFrame, target: str, quarantine: str,
    on_error: str = "quarantine",
) -> LoadResult:
    """Load delivered lines: repeats count once, a line already stored is not
    loaded again, bad lines go to ``quarantine``."""
    stored = read_if_exists(details.sparkSession, target)
    checked = check_order_line_batch(details, headers, products, stored)
    return validated_load(checked, target, quarantine, on_error)


# Flights --------------------------------------------------------------------

# Longest text that the flight table holds.
FLIGHT_LENGTHS = {"flight_no": 10, "airline_id": 10, "origin": 10, "destination": 10, "airline_name": 40}


def check_flight_batch(batch: DataFrame, runways: DataFrame) -> DataFrame:
    """Imported flights with their load violations: unreadable records, text
    that is too long (blanks count) and unknown runways."""
    rows = flag_members(batch, runways, "runway_no", "_known_runway")
    unreadable = F.col(CORRUPT_COLUMN).isNotNull()
    checks = [("unreadable", unreadable), ("unknown_runway", ~unreadable & ~F.col("_known_runway"))] + [
        (f"{name}_too_long", F.length(name) > most) for name, most in FLIGHT_LENGTHS.items()
    ]
    return rows.withColumn("violations", violations(*checks)).drop("_known_runway")


def import_flights(spark: SparkSession, path: str, runways: DataFrame, target: str, quarantine: str) -> LoadResult:
    """Import a delimited flight schedule and append its good records to ``target``.

    The others go to ``quarantine`` with their reasons; records that cannot be
    read keep their raw text in ``_corrupt_record``.
    """
    columns = TABLE_SCHEMAS["flights"]
    checked = check_flight_batch(bulk_import_csv(spark, path, columns), runways)
    return validated_load(checked, target, quarantine, prepare=lambda rows: rows.select(columns.fieldNames()))


# Bag-handling records -------------------------------------------------------


def check_bag_event_batch(events: DataFrame, tickets: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct bag-handling records with their load violations.

    Many records have no ticket or no staff member.  They are looked up under
    a key of their own, so that they do not all meet in one task; what the
    lookup says of them is not used.
    """
    rows = events.dropDuplicates()
    for name, parents in (("ticket", tickets), ("staff", staff)):
        spread = F.coalesce(F.col(f"{name}_id").cast("long"), F.xxhash64("luggage_id", "event_time"))
        keys = parents.select(F.col(f"{name}_id").cast("long").alias("_key"))
        rows = flag_members(rows.withColumn("_key", spread), keys, "_key", f"_known_{name}").drop("_key")
    stage = F.col("stage")
    checks = [
        ("bad_stage", ~stage.isin(*BAG_STAGES) | stage.isNull()),
        ("op_not_insert", (F.col("op") != "I") | F.col("op").isNull()),
        ("unknown_ticket", F.col("ticket_id").isNotNull() & ~F.col("_known_ticket")),
        ("unknown_staff", F.col("staff_id").isNotNull() & ~F.col("_known_staff")),
    ] + [
        (f"{c}_missing", stage.isin(*stages) & F.col(c).isNull())
        for c, stages in BAG_REQUIRED.items()
    ]
    return rows.withColumn("violations", violations(*checks)).drop("_known_ticket", "_known_staff")


def load_bag_events(
    events: DataFrame, tickets: DataFrame, staff: DataFrame, target: str, quarantine: str,
    on_error: str = "quarantine",
) -> LoadResult:
    """Append accepted records to one table per stage (``stage=...`` folders)."""
    checked = check_bag_event_batch(events, tickets, staff)
    return validated_load(checked, target, quarantine, on_error, partition_by=["stage"])
