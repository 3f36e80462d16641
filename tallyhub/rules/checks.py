"""Row checks that return the input rows with a ``violations`` array.

Each check names the failing columns or rules in a sorted array, empty when
the row passes, so a caller can fail a whole batch, quarantine rejects, or
just report.  All checks are set-based: keys are compared through joins and
counts, never row by row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tallyhub.functions.scalar import parse_typed_date, typed_date_is_valid, violations
from tallyhub.operators.joins import flag_members, join_null_safe, possible_members

# Declared length limits of the passenger columns, in characters.
PASSENGER_LENGTHS = {
    "first_name": 40,
    "last_name": 40,
    "email": 40,
    "street": 20,
    "city": 20,
    "state": 20,
    "country": 20,
}
PASSENGER_ADDRESS_FIELDS = {"street", "city", "state", "country"}

# Columns a passenger row must have.
PASSENGER_REQUIRED = ["first_name", "last_name", "address", "contact_no", "passport_no"]

# Columns a bag check-in record must have.
CHECKIN_REQUIRED = ["ticket_id", "staff_id", "weight", "event_time"]


def passenger_type_checks() -> list[tuple[str, object]]:
    """(name, failing condition) pairs for the passenger type and length rules."""
    checks = []
    for name, limit in PASSENGER_LENGTHS.items():
        c = F.col(f"address.{name}") if name in PASSENGER_ADDRESS_FIELDS else F.col(name)
        checks.append((name, F.char_length(c) > limit))
    checks.append(("dob", ~typed_date_is_valid("dob")))
    return checks


def check_passenger_types(passengers: DataFrame) -> DataFrame:
    """Passenger rows with the names of columns too long or not a valid date."""
    return passengers.select("passenger_id", violations(*passenger_type_checks()).alias("violations"))


def type_checks(
    schema: StructType, lengths: Mapping[str, int] | None = None
) -> list[tuple[str, object]]:
    """(name, failing condition) pairs for raw text columns against ``schema``.

    A value fails its declared type when it is present but does not convert
    (``try_cast`` gives NULL); a text value fails its length when it has more
    than ``lengths[name]`` characters.  NULL passes; required values are a
    separate rule.
    """
    lengths = lengths or {}
    out = []
    for field in schema.fields:
        c = F.col(field.name)
        if not isinstance(field.dataType, StringType):
            out.append((field.name, c.isNotNull() & c.try_cast(field.dataType).isNull()))
        if field.name in lengths:
            out.append((f"{field.name}_length", F.char_length(c.cast("string")) > lengths[field.name]))
    return out


def check_types(
    batch: DataFrame, id_cols: Sequence[str], schema: StructType,
    lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows of a raw (text) batch with the names of values that break the
    declared types and lengths."""
    return batch.select(*id_cols, violations(*type_checks(schema, lengths)).alias("violations"))


def not_null_checks(required: Sequence[str]) -> list[tuple[str, object]]:
    return [(c, F.col(c).isNull()) for c in required]


def check_checkin_not_null(events: DataFrame) -> DataFrame:
    """Every check-in record with the names of its missing required values."""
    return events.where(F.col("stage") == "checkin").select(
        "luggage_id", "event_time", violations(*not_null_checks(CHECKIN_REQUIRED)).alias("violations")
    )


def key_counts(batch: DataFrame, keys: str | Sequence[str], out_col: str = "_key_count") -> DataFrame:
    """Add ``out_col``: how many rows of ``batch`` share the row's non-NULL key.

    The counts come from a grouped count (map-side partial aggregation), joined
    back on the key, rather than a window over the key: a window would sort all
    rows of a hot key, or all NULL keys, in one task.  Rows with a NULL key part
    get NULL.  NULL keys are counted too, so that both sides read the same rows
    and Spark computes those only once.
    """
    cols = [keys] if isinstance(keys, str) else list(keys)
    counts = batch.groupBy(*cols).agg(F.count(F.lit(1)).alias(out_col))
    counted = join_null_safe(batch, counts, cols, "left")
    incomplete = F.array_contains(F.array(*(F.col(c).isNull() for c in cols)), True)
    return counted.withColumn(out_col, F.when(~incomplete, F.col(out_col)))


def key_checks(batch: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Add key columns to ``batch``: ``_key_count`` (rows of the batch with the
    same key) and ``_key_stored`` (key already in ``stored``).

    Stored keys that the batch cannot hold are dropped before any are moved."""
    counted = key_counts(batch, key)
    if stored is None:
        return counted.withColumn("_key_stored", F.lit(False))
    known = possible_members(stored.select(key).where(F.col(key).isNotNull()), batch, key)
    return flag_members(counted, known, key, "_key_stored")


def primary_key_violations(key: str) -> list[tuple[str, object]]:
    return [
        ("null_key", F.col(key).isNull()),
        ("repeated_in_batch", F.col(key).isNotNull() & (F.col("_key_count") > 1)),
        ("already_stored", F.col("_key_stored")),
    ]


def check_primary_key(batch: DataFrame, stored: DataFrame | None, key: str) -> DataFrame:
    """Batch rows with violations ``null_key``, ``repeated_in_batch`` (the key is
    on more than one batch row) and ``already_stored``."""
    return key_checks(batch, stored, key).withColumn(
        "violations", violations(*primary_key_violations(key))
    ).drop("_key_count", "_key_stored")


def foreign_key_flags(
    df: DataFrame, parents: Mapping[str, tuple[DataFrame, str]]
) -> tuple[DataFrame, list[tuple[str, object]]]:
    """Join a membership flag per foreign key; returns the frame and the checks.

    ``parents`` maps a column of ``df`` to (parent table, parent key column).
    A NULL foreign key is not a violation.
    """
    checks = []
    for col, (parent, parent_key) in parents.items():
        flag = f"_has_{col}"
        keys = parent.select(F.col(parent_key).alias(col)).where(F.col(col).isNotNull())
        df = flag_members(df, keys, col, flag)
        checks.append((col, F.col(col).isNotNull() & ~F.col(flag)))
    return df, checks


def check_foreign_keys(
    df: DataFrame, id_cols: Sequence[str], parents: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Rows of ``df`` with the names of foreign keys that match no parent row."""
    flagged, checks = foreign_key_flags(df, parents)
    return flagged.select(*id_cols, violations(*checks).alias("violations"))


def check_ticket_foreign_keys(
    tickets: DataFrame, passengers: DataFrame, flights: DataFrame
) -> DataFrame:
    """Tickets whose passenger or flight does not exist, by name in ``violations``."""
    return check_foreign_keys(
        tickets,
        ["ticket_id"],
        {"passenger_id": (passengers, "passenger_id"), "flight_id": (flights, "flight_id")},
    )


def check_bag_primary_key(events: DataFrame, cutoff: str = "2024-07-01 00:00:00") -> DataFrame:
    """Check-in records from ``cutoff`` on, checked against earlier ones as stored."""
    at = F.lit(cutoff).cast("timestamp_ntz")
    rows = events.where(F.col("stage") == "checkin")
    stored = rows.where(F.col("event_time") < at).select("luggage_id")
    batch = rows.where(F.col("event_time") >= at).select("luggage_id", "event_time")
    return check_primary_key(batch, stored, "luggage_id")


def normalize_passenger_dob(passengers: DataFrame) -> DataFrame:
    """Typed-in birth dates as dates, with a flag for text that is not a date."""
    return passengers.select(
        "passenger_id",
        parse_typed_date("dob").alias("dob_date"),
        typed_date_is_valid("dob").alias("dob_valid"),
    )
