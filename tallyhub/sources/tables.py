"""Declared schemas of the sales and airport tables, and readers for them.

Reading under a declared schema skips footer-based schema inference and makes a
drifted file fail loudly instead of changing column types downstream.  Timestamps
are wall-clock values without a time zone (``timestamp_ntz``); money is
``decimal(19,4)``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 4)
WEIGHT = DecimalType(8, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


ADDRESS = _schema(
    ("apt", IntegerType()),
    ("street", StringType()),
    ("city", StringType()),
    ("state", StringType()),
    ("zip_code", IntegerType()),
    ("country", StringType()),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "order_headers": _schema(
        ("sales_order_id", LongType()),
        ("customer_id", LongType()),
        ("salesperson_id", LongType()),
        ("territory_id", IntegerType()),
        ("order_date", TimestampNTZType()),
        ("total_due", MONEY),
        ("online_order", BooleanType()),
    ),
    "order_details": _schema(
        ("sales_order_id", LongType()),
        ("line_no", IntegerType()),
        ("product_id", LongType()),
        ("order_qty", IntegerType()),
        ("unit_price", MONEY),
        ("arrived_at", TimestampNTZType()),
    ),
    "accounts": _schema(
        ("customer_id", LongType()),
        ("person_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("territory_id", IntegerType()),
        ("account_number", StringType()),
    ),
    "sales_reps": _schema(
        ("salesperson_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("territory_id", IntegerType()),
        ("bonus", MONEY),
        ("sales_quota", MONEY),
    ),
    "products": _schema(
        ("product_id", LongType()),
        ("name", StringType()),
        ("product_number", StringType()),
        ("color", StringType()),
        ("list_price", MONEY),
        ("sell_start_date", DateType()),
    ),
    "bom_edges": _schema(
        ("bom_id", LongType()),
        ("assembly_id", LongType()),
        ("component_id", LongType()),
        ("per_assembly_qty", WEIGHT),
        ("start_date", DateType()),
        ("end_date", DateType()),
        ("unit_measure", StringType()),
    ),
    "flights": _schema(
        ("flight_id", LongType()),
        ("flight_no", StringType()),
        ("airline_id", StringType()),
        ("airline_name", StringType()),
        ("runway_no", IntegerType()),
        ("origin", StringType()),
        ("destination", StringType()),
        ("schedule_date", DateType()),
        ("schedule_time", IntegerType()),
        ("actual_time", IntegerType()),
    ),
    "tickets": _schema(
        ("ticket_id", LongType()),
        ("passenger_id", LongType()),
        ("flight_id", LongType()),
        ("class", StringType()),
    ),
    "passengers": _schema(
        ("passenger_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("dob", StringType()),
        ("address", ADDRESS),
        ("contact_no", LongType()),
        ("email", StringType()),
        ("passport_no", StringType()),
    ),
    "staff": _schema(
        ("staff_id", LongType()),
        ("first_name", StringType()),
        ("last_name", StringType()),
        ("dob", DateType()),
        ("manager_id", LongType()),
        ("designation", StringType()),
        ("department", StringType()),
        ("contact_no", StringType()),
        ("email", StringType()),
    ),
    "runways": _schema(
        ("runway_no", IntegerType()),
        ("capacity", StringType()),
        ("runway_length", StringType()),
    ),
    "bag_events": _schema(
        ("luggage_id", LongType()),
        ("stage", StringType()),
        ("op", StringType()),
        ("ticket_id", LongType()),
        ("staff_id", LongType()),
        ("weight", WEIGHT),
        ("station_no", IntegerType()),
        ("event_time", TimestampNTZType()),
    ),
    "enrollments": _schema(
        ("student_id", LongType()),
        ("course_id", LongType()),
        ("register_date", DateType()),
    ),
    "fines": _schema(
        ("student_id", LongType()),
        ("issue_date", DateType()),
        ("amount", MONEY),
        ("paid_date", StringType()),
    ),
    "nation": _schema(
        ("n_nationkey", IntegerType()),
        ("n_name", StringType()),
        ("n_regionkey", IntegerType()),
    ),
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder`` (one Parquet file or folder)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table under its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def stream_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    The file source watches folders; a single file is named through a one-item
    glob alternation so that exactly that file is picked up.
    """
    if "://" not in path and os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{{{tail}}}"
    return path


def stream_table(
    spark: SparkSession, source: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` at ``source`` (a file or a folder of files) as a stream.

    Adds ``_arrival_time``, ``_arrival_file`` and ``_arrival_row``, which order
    rows as they arrived: files by modification time, then path, and rows by
    their position in the file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(stream_path(source))
    return df.select(
        *[F.col(f.name) for f in TABLE_SCHEMAS[name].fields],
        F.unix_micros(F.col("_metadata.file_modification_time")).alias("_arrival_time"),
        F.col("_metadata.file_path").alias("_arrival_file"),
        F.col("_metadata.row_index").alias("_arrival_row"),
    )
