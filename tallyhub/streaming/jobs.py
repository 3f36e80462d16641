"""Streaming versions of the bag, order and flight rules.

Every ``start_*`` function starts a query over a file stream source (a folder
of Parquet files, or one file) and returns the :class:`StreamingQuery`; the
matching ``*_result`` function reads the current result from the job's output
folder.  ``trigger`` defaults to processing everything available and stopping
(``availableNow``); pass e.g. ``{"processingTime": "1 minute"}`` to keep
running.  Each output folder holds the query checkpoint under ``_checkpoint``,
so restarting with the same folder resumes where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tallyhub.functions.scalar import punctuality
from tallyhub.plans import baggage
from tallyhub.plans.airport import punctuality_counts
from tallyhub.rules.crypto import encrypt_column
from tallyhub.rules.totals import AMOUNT_TYPE, order_amounts
from tallyhub.sources.tables import TABLE_SCHEMAS, stream_table
from tallyhub.streaming.state import (
    BATCH_COL,
    merge_batch,
    read_batches,
    read_latest,
    write_batch,
)

EVENT_COLS = [f.name for f in TABLE_SCHEMAS["bag_events"].fields]
LINE_COLS = [f.name for f in TABLE_SCHEMAS["order_details"].fields]
ARRIVAL = ["_arrival_time", "_arrival_file", "_arrival_row"]


def _start(df: DataFrame, out: str, trigger: dict | None, **kwargs) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if "foreach_batch" in kwargs:
        writer = writer.foreachBatch(kwargs.pop("foreach_batch"))
    for key, value in kwargs.items():
        writer = getattr(writer, key)(value)
    return writer.start()


def _file_sink(df: DataFrame, path: str, out: str, trigger: dict | None) -> StreamingQuery:
    """Append to Parquet files at ``path``; the sink's commit log makes it exactly-once."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{out}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def _table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A table written per micro-batch; without rows if no batch had any."""
    return read_batches(spark, path, StructType.fromDDL(ddl))


# Inbound bag admission ------------------------------------------------------


# Tickets with ids in one run of 2^8 share a state, so that one call decides for all
# of them.  However many tickets there are, a state holds no more than such a run.
TICKET_RUN_BITS = 8
# pandas would turn whole numbers beside a null into doubles, so ids pass through it as text.
ID_COLS = ["luggage_id", "ticket_id", "staff_id"]


def _admit(limit: int):
    """Decide the new rows of a run of tickets; its state is the bags they have admitted, at most ``limit`` each."""

    def decide(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(frames).sort_values(ARRIVAL)
        tickets, bags = state.get if state.exists else ([], [])
        n_held = len(bags)
        seen = pd.DataFrame({"ticket": [*tickets, *rows["ticket_id"]], "bag": [*bags, *rows["luggage_id"]]}, dtype=object)
        first = seen.drop_duplicates()
        place = first.groupby("ticket", dropna=False).cumcount()
        held = first[(place < limit) | (first.index < n_held)]
        pair = seen.groupby(["ticket", "bag"], dropna=False).ngroup()
        admitted = pair.isin(pair[held.index]).to_numpy()[n_held:]
        state.update((held["ticket"].tolist(), held["bag"].tolist()))
        yield rows.assign(admitted=admitted)[[*EVENT_COLS, "admitted"]]

    return decide


def start_bag_admission(
    spark: SparkSession, source: str, out: str, limit: int = 3, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Admit inbound bags as they arrive, at most ``limit`` per ticket.

    Spark's state store keeps the admitted bags of every ticket and the rows seen,
    so a micro-batch looks up only its own runs of tickets and its own rows, however
    many came before.  A repeat gets the decision of the row that it repeats, because a
    full ticket stays full, and is then dropped.  ``out/decisions`` holds every
    distinct row with its decision, ``out/inbound`` the admitted ones.
    """
    events = stream_table(spark, source, "bag_events", max_files_per_trigger)
    inbound = events.where(F.col("stage") == "inbound")
    inbound = inbound.withColumn("_ticket_run", F.shiftright("ticket_id", TICKET_RUN_BITS))
    inbound = inbound.withColumns({c: F.col(c).cast("string") for c in ID_COLS})
    decided = inbound.groupBy("_ticket_run").applyInPandasWithState(
        _admit(limit), inbound.select(*EVENT_COLS).schema.add("admitted", "boolean"),
        "tickets array<string>, bags array<string>", "append", GroupStateTimeout.NoTimeout,
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_batch(batch, f"{out}/decisions", batch_id)
            write_batch(batch.where("admitted").drop("admitted"), f"{out}/inbound", batch_id)
        finally:
            batch.unpersist()

    # The projection gives rows the format that a shuffle needs; those from pandas lack it.
    decided = decided.withColumn("admitted", F.coalesce("admitted", F.lit(False)))
    decided = decided.withColumns({c: F.col(c).cast("long") for c in ID_COLS})
    return _start(decided.dropDuplicates(), out, trigger, foreach_batch=process)


def bag_admission_result(spark: SparkSession, out: str) -> DataFrame:
    """Every distinct inbound row seen so far with its decision."""
    schema = StructType([*TABLE_SCHEMAS["bag_events"].fields]).add("admitted", "boolean")
    return read_batches(spark, f"{out}/decisions", schema).select(
        "luggage_id", "ticket_id", "event_time", "admitted"
    )


# Order totals -----------------------------------------------------------------


def start_order_totals(
    spark: SparkSession, source: str, headers: DataFrame, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep order amounts before tax current as order lines arrive.

    Spark's state store drops repeated deliveries and keeps a running sum per
    order; each micro-batch writes only the orders whose amount changed to
    ``out/totals`` (update mode), so no batch re-reads earlier lines.  Lines
    of unknown orders are dropped by a semi join with the fixed headers.
    """
    lines = stream_table(spark, source, "order_details", max_files_per_trigger).select(*LINE_COLS)
    orders = headers.select("sales_order_id").dropDuplicates()
    amounts = order_amounts(lines.dropDuplicates().join(orders, "sales_order_id", "left_semi"))

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out}/totals", batch_id, ["sales_order_id"], ["amount_before_tax"])

    return _start(amounts, out, trigger, foreach_batch=process, outputMode="update")


def order_totals_result(spark: SparkSession, out: str) -> DataFrame:
    """Current amount before tax of every order with lines."""
    return read_latest(spark, f"{out}/totals", StructType.fromDDL(f"sales_order_id long, amount_before_tax {AMOUNT_TYPE}"), ["sales_order_id"], ["amount_before_tax"])


# Passport encryption ------------------------------------------------------------


def start_passport_encryption(
    spark: SparkSession, source: str, out: str, key: bytes | str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Write passenger records to ``out/passengers`` with the passport encrypted.

    Stateless; the file sink's commit log makes a restart write no row twice.
    The plaintext passport never reaches the sink.
    """
    passengers = stream_table(spark, source, "passengers", max_files_per_trigger)
    cols = [f.name for f in TABLE_SCHEMAS["passengers"].fields]
    enc = encrypt_column(passengers.select(*cols), "passport_no", key, "passport_enc")
    return _file_sink(enc, f"{out}/passengers", out, trigger)


def passport_encryption_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/passengers").select("passenger_id", "passport_enc")


# Check-in limit alerts ----------------------------------------------------------


def start_checkin_limit_alerts(
    spark: SparkSession, source: str, out: str, limit: int = 3, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Alert once per ticket when its distinct checked bags pass ``limit``.

    Spark keeps the distinct (ticket, bag) pairs and the per-ticket counts in
    its state store; each micro-batch emits the tickets whose count changed.
    Counts above the limit go to ``out/counts``; a ticket's first such count
    goes to ``out/alerts``.
    """
    events = stream_table(spark, source, "bag_events", max_files_per_trigger)
    pairs = events.where(
        (F.col("stage") == "checkin") & (F.col("op") == "I") & F.col("ticket_id").isNotNull()
    ).select("ticket_id", "luggage_id")
    counts = pairs.dropDuplicates(["ticket_id", "luggage_id"]).groupBy("ticket_id").agg(
        F.count(F.lit(1)).alias("bags")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        over = batch.where(F.col("bags") > limit)
        merge_batch(over, f"{out}/counts", batch_id, ["ticket_id"], ["bags"])
        alerted = read_batches(s, f"{out}/alerts", over.schema, before=batch_id)
        write_batch(over.join(alerted.select("ticket_id"), "ticket_id", "left_anti"),
                    f"{out}/alerts", batch_id)

    return _start(counts, out, trigger, foreach_batch=process, outputMode="update")


def checkin_limit_result(spark: SparkSession, out: str) -> DataFrame:
    """Tickets over the limit with their current distinct bag count."""
    return read_latest(spark, f"{out}/counts", StructType.fromDDL("ticket_id long, bags long"), ["ticket_id"], ["bags"])


def checkin_limit_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per ticket: the count at which it first passed the limit."""
    return _table(spark, f"{out}/alerts", "ticket_id long, bags long").select("ticket_id", "bags", BATCH_COL)


# Lost luggage list --------------------------------------------------------------

TRACKED_COLS = ["luggage_id", "stage", "op", "ticket_id", "staff_id"]


def start_lost_luggage(
    spark: SparkSession, source: str, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Track check-ins and loadings so the list of bags not yet loaded can be
    read at any time (:func:`lost_luggage_result`).

    Each micro-batch appends its distinct check-in and loading records to
    ``out/tracked``; the list is derived from that table, so a bag enters with
    its check-in and leaves with its loading whichever arrives first.
    """
    events = stream_table(spark, source, "bag_events", max_files_per_trigger)
    tracked = events.where(
        ((F.col("stage") == "checkin") & (F.col("op") == "I")) | (F.col("stage") == "loading")
    ).select(*TRACKED_COLS)

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.dropDuplicates(), f"{out}/tracked", batch_id)

    return _start(tracked, out, trigger, foreach_batch=process)


def lost_luggage_result(
    spark: SparkSession, out: str, tickets: DataFrame, passengers: DataFrame,
    flights: DataFrame, staff: DataFrame,
) -> DataFrame:
    """The current list of checked bags without a loading record, with details."""
    tracked = read_batches(spark, f"{out}/tracked", TABLE_SCHEMAS["bag_events"]).select(*TRACKED_COLS)
    return baggage.lost_luggage(tracked, tickets, passengers, flights, staff)


# Bag feed de-duplication -----------------------------------------------------------


def start_bag_event_dedupe(
    spark: SparkSession, source: str, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct bag-handling record once to ``out/clean``.

    Spark's state store remembers every row seen, however late a repeat comes
    (no watermark, because a repeat may arrive at any time); use the RocksDB
    state store provider when that state outgrows executor memory.
    """
    events = stream_table(spark, source, "bag_events", max_files_per_trigger).select(*EVENT_COLS)
    return _file_sink(events.dropDuplicates(), f"{out}/clean", out, trigger)


def bag_event_dedupe_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["bag_events"]).parquet(f"{out}/clean")


# Punctuality counts ---------------------------------------------------------------

COUNT_COLS = ["early", "on_time", "late", "reported"]


def start_airline_punctuality_counts(
    spark: SparkSession, source: str, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running early / on-time / late counts per airline as reports arrive.

    A streaming aggregation in update mode: each micro-batch writes the
    airlines whose counts changed to ``out/counts``.
    """
    flights = stream_table(spark, source, "flights", max_files_per_trigger)
    labelled = flights.where(F.col("actual_time").isNotNull()).select(
        "airline_id", punctuality("actual_time", "schedule_time").alias("status")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out}/counts", batch_id, ["airline_id"], COUNT_COLS)

    return _start(punctuality_counts(labelled), out, trigger, foreach_batch=process,
                  outputMode="update")


def airline_punctuality_result(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/counts", StructType.fromDDL("airline_id string, " + ", ".join(f"{c} long" for c in COUNT_COLS)), ["airline_id"], COUNT_COLS)


# Daily product quantities ----------------------------------------------------------


def start_daily_product_qty(
    spark: SparkSession, source: str, headers: DataFrame, out: str, trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Quantity per product and order date, updated as lines arrive.

    Repeated deliveries are dropped by Spark's state store before the lines are
    joined to the fixed order headers and summed; a line arriving weeks late
    updates its order's day.
    """
    lines = stream_table(spark, source, "order_details", max_files_per_trigger).select(*LINE_COLS)
    dates = headers.select("sales_order_id", F.to_date("order_date").alias("order_date"))
    qty = (
        lines.dropDuplicates()
        .join(dates, "sales_order_id", "inner")
        .groupBy("order_date", "product_id")
        .agg(F.sum("order_qty").cast("long").alias("qty"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out}/qty", batch_id, ["order_date", "product_id"], ["qty"])

    return _start(qty, out, trigger, foreach_batch=process, outputMode="update")


def daily_product_qty_result(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, f"{out}/qty", StructType.fromDDL("order_date date, product_id long, qty long"), ["order_date", "product_id"], ["qty"])
