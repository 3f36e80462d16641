"""Streaming jobs: restarts resume, replays change nothing, results equal batch."""

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhub.plans import baggage
from tallyhub.rules import admission, crypto
from tallyhub.rules.totals import known_order_lines, order_amounts
from tallyhub.sources.tables import TABLE_SCHEMAS, read_table
from tallyhub.streaming import jobs as streams
from tallyhub.streaming import state

from compare import as_bag


def split_into_files(spark, folder, name, target, parts):
    """Write table ``name`` as ``parts`` files in row order, oldest first."""
    table = pq.read_table(f"{folder}/{name}.parquet")
    size = table.num_rows // parts + 1
    os.makedirs(target, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{target}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def drop_last_commit(out):
    commits = sorted((f for f in os.listdir(f"{out}/_checkpoint/commits") if f.isdigit()), key=int)
    os.remove(f"{out}/_checkpoint/commits/{commits[-1]}")
    crc = f"{out}/_checkpoint/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def odd(data_dir):
    return f"{data_dir}/odd"


def test_order_totals_resume_and_replay(spark, odd, scratch):
    src = f"{scratch}/src"
    paths = split_into_files(spark, odd, "order_details", src, 4)
    os.makedirs(f"{scratch}/held")
    held = [f"{scratch}/held/{os.path.basename(p)}" for p in paths[2:]]
    for p, h in zip(paths[2:], held):
        os.rename(p, h)
    headers = read_table(spark, odd, "order_headers")
    out = f"{scratch}/out"
    run(streams.start_order_totals(spark, src, headers, out, max_files_per_trigger=1))
    for p, h in zip(paths[2:], held):
        os.rename(h, p)
    run(streams.start_order_totals(spark, src, headers, out, max_files_per_trigger=1))
    drop_last_commit(out)
    run(streams.start_order_totals(spark, src, headers, out, max_files_per_trigger=1))
    got = streams.order_totals_result(spark, out).collect()
    want = order_amounts(known_order_lines(read_table(spark, odd, "order_details"), headers)).collect()
    assert as_bag(got) == as_bag(want)


def test_bag_admission_equals_batch_in_arrival_order(spark, odd, scratch):
    src = f"{scratch}/src"
    split_into_files(spark, odd, "bag_events", src, 3)
    out = f"{scratch}/out"
    run(streams.start_bag_admission(spark, src, out, max_files_per_trigger=1))
    drop_last_commit(out)
    run(streams.start_bag_admission(spark, src, out, max_files_per_trigger=1))
    got = streams.bag_admission_result(spark, out)

    events = spark.read.parquet(f"{odd}/bag_events.parquet")
    ordered = events.withColumn("_arrival", F.col("_metadata.row_index")).where(F.col("stage") == "inbound")
    cols = [c for c in events.columns]
    distinct = ordered.groupBy(*cols).agg(F.min("_arrival").alias("_arrival"))
    want = admission.quota_admission(distinct, None, "ticket_id", "luggage_id", ["_arrival"], 3)
    want = want.select("luggage_id", "ticket_id", "event_time", "admitted")
    assert as_bag(got.collect()) == as_bag(want.collect())
    admitted = got.where("admitted").groupBy("ticket_id").agg(F.countDistinct("luggage_id").alias("n"))
    assert admitted.where("n > 3").count() == 0
    inbound = spark.read.parquet(f"{out}/inbound")
    assert inbound.count() == got.where("admitted").count()


def test_bag_admission_decides_for_many_tickets_at_once(spark, scratch):
    rng = random.Random(5)
    big = 1 << 60  # made up: ids that a double cannot hold
    tickets = [None, -1, -2, big + 1, *range(1000)]
    rows = []
    for minute in range(4000):
        ticket = rng.choice(tickets[:6] if minute % 4 == 0 else tickets)
        bag = rng.choice([None, *(big + i for i in range(7))])
        staff = rng.choice([None, big + 3])
        rows.append((bag, "inbound", "I", ticket, staff, None, 1, datetime(2024, 1, 1) + timedelta(minutes=minute)))
    schema = TABLE_SCHEMAS["bag_events"]
    os.makedirs(f"{scratch}/src")
    for i in range(2):
        path = f"{scratch}/src/part-{i}.parquet"
        columns = zip(*rows[i * 2000 : i * 2000 + 2000], strict=True)
        pq.write_table(pa.table([pa.array(c, t.type) for c, t in zip(columns, to_arrow_schema(schema), strict=True)], schema.names), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    query = streams.start_bag_admission(spark, f"{scratch}/src", f"{scratch}/out", max_files_per_trigger=1)
    run(query)

    held, want = {}, []
    for row in rows:
        bags = held.setdefault(row[3], [])
        if row[0] not in bags and len(bags) < 3:
            bags.append(row[0])
        want.append((*row, row[0] in bags))
    got = spark.read.parquet(f"{scratch}/out/decisions").select(*schema.names, "admitted").collect()
    assert sorted(map(tuple, got), key=lambda r: r[7]) == want
    states = [s["numRowsTotal"] for s in query.lastProgress["stateOperators"]]
    assert min(states) < 20


def test_dedupe_restart_writes_no_row_twice(spark, odd, scratch):
    src = f"{scratch}/src"
    paths = split_into_files(spark, odd, "bag_events", src, 3)
    os.makedirs(f"{scratch}/held")
    later = f"{scratch}/held/{os.path.basename(paths[2])}"
    os.rename(paths[2], later)
    out = f"{scratch}/out"
    run(streams.start_bag_event_dedupe(spark, src, out, max_files_per_trigger=1))
    assert spark.read.parquet(f"{out}/clean").count() < read_table(spark, odd, "bag_events").dropDuplicates().count()
    os.rename(later, paths[2])
    run(streams.start_bag_event_dedupe(spark, src, out, max_files_per_trigger=1))
    got = streams.bag_event_dedupe_result(spark, out).collect()
    want = read_table(spark, odd, "bag_events").dropDuplicates().collect()
    assert as_bag(got) == as_bag(want)


def test_checkin_alerts_fire_once_per_ticket(spark, odd, scratch):
    src = f"{scratch}/src"
    split_into_files(spark, odd, "bag_events", src, 4)
    out = f"{scratch}/out"
    run(streams.start_checkin_limit_alerts(spark, src, out, max_files_per_trigger=1))
    drop_last_commit(out)
    run(streams.start_checkin_limit_alerts(spark, src, out, max_files_per_trigger=1))
    got = streams.checkin_limit_result(spark, out).collect()
    want = admission.bag_limit_check(read_table(spark, odd, "bag_events")).collect()
    assert as_bag(got) == as_bag(want)
    alerts = streams.checkin_limit_alerts(spark, out)
    assert alerts.count() == alerts.select("ticket_id").distinct().count() == len(want)


def test_lost_luggage_list_equals_batch(spark, odd, scratch):
    src = f"{scratch}/src"
    split_into_files(spark, odd, "bag_events", src, 3)
    out = f"{scratch}/out"
    run(streams.start_lost_luggage(spark, src, out, max_files_per_trigger=1))
    dims = [read_table(spark, odd, n) for n in ("tickets", "passengers", "flights", "staff")]
    got = streams.lost_luggage_result(spark, out, *dims).collect()
    want = baggage.lost_luggage(read_table(spark, odd, "bag_events"), *dims).collect()
    assert as_bag(got) == as_bag(want)


def test_passport_stream_decrypts_and_holds_no_plaintext(spark, odd, scratch):
    key = b"fedcba9876543210"  # made up for the test
    src = f"{scratch}/src"
    split_into_files(spark, odd, "passengers", src, 2)
    out = f"{scratch}/out"
    run(streams.start_passport_encryption(spark, src, out, key, max_files_per_trigger=1))
    run(streams.start_passport_encryption(spark, src, out, key, max_files_per_trigger=1))
    stored = spark.read.parquet(f"{out}/passengers")
    assert "passport_no" not in stored.columns
    back = crypto.decrypt_column(stored, "passport_enc", key, "passport_no").select("passenger_id", "passport_no")
    want = read_table(spark, odd, "passengers").select("passenger_id", "passport_no")
    assert as_bag(back.collect()) == as_bag(want.collect())


def test_late_results_read_few_files(spark, scratch):
    for batch_id in range(40):
        rows = spark.createDataFrame([(batch_id % 7, batch_id)], "k long, v long").coalesce(1)
        state.merge_batch(rows, f"{scratch}/t", batch_id, ["k"], ["v"])
    # A replayed batch, also the one that merges, changes nothing.
    state.merge_batch(rows, f"{scratch}/t", 39, ["k"], ["v"])
    got = state.read_latest(spark, f"{scratch}/t", rows.schema, ["k"], ["v"])
    assert {r.k: r.v for r in got.collect()} == {b % 7: b for b in range(33, 40)}
    assert len(got.inputFiles()) <= state.MERGE_EVERY + spark.sparkContext.defaultParallelism
