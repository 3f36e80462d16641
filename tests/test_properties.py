"""Properties that hold for any input: quotas, partitioning, load splits, round trips."""


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhub import jobs
from tallyhub.plans import baggage
from tallyhub.rules import admission, checks, crypto
from tallyhub.sources.tables import read_table

from compare import as_bag

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def sequential(rows, held, limit):
    taken = {}
    for t, b in held:
        taken.setdefault(t, set()).add(b)
    out = []
    for t, b, when in sorted(rows, key=lambda r: (r[2], r[1])):
        bags = taken.setdefault(t, set())
        ok = b in bags or len(bags) < limit
        if ok:
            bags.add(b)
        out.append((t, b, when, ok))
    return sorted(out)


@SETTINGS
@given(
    rows=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9), st.integers(0, 30)), min_size=1, max_size=40, unique=True),
    held=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 9)), max_size=8, unique=True),
    limit=st.integers(1, 4),
)
def test_quota_equals_sequential_admission(spark, rows, held, limit):
    batch = spark.createDataFrame(rows, "t long, b long, w int")
    held_df = spark.createDataFrame(held, "t long, b long") if held else None
    got = admission.quota_admission(batch, held_df, "t", "b", ["w"], limit).collect()
    assert sorted((r.t, r.b, r.w, r.admitted) for r in got) == sequential(rows, held, limit)


@SETTINGS
@given(keys=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=1, max_size=30))
def test_primary_key_rejects_exactly_null_and_repeated_keys(spark, keys):
    batch = spark.createDataFrame([(k,) for k in keys], "k long")
    got = checks.check_primary_key(batch, None, "k").collect()
    assert len(got) == len(keys)
    for r in got:
        bad = r.k is None or keys.count(r.k) > 1
        assert bool(r.violations) == bad


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=10))
def test_encryption_round_trips(spark, texts):
    key = b"0123456789abcdef"  # made up for the test
    df = spark.createDataFrame(list(enumerate(texts)), "passenger_id long, passport_no string")
    back = crypto.decrypt_column(crypto.encrypt_passports(df, key), "passport_enc", key, "p")
    assert sorted((r.passenger_id, r.p) for r in back.collect()) == sorted(enumerate(texts))


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    folder = f"{data_dir}/odd"
    names = ["top_products_per_territory_year", "territory_summary", "customer_rank_in_territory",
             "agent_lost_bag_counts", "bag_quota_admission", "check_bag_primary_key"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            for n in names:
                results.setdefault(n, []).append(as_bag(getattr(jobs, n)(spark, folder).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n, (a, b) in results.items():
        assert a == b, n


def test_pivot_rows_sum_to_weekday_counts(spark, data_dir):
    folder = f"{data_dir}/odd"
    long = jobs.orders_by_weekday(spark, folder).groupBy("full_name").agg(F.sum("total_orders").alias("n"))
    wide = jobs.orders_by_weekday_pivot(spark, folder).select(
        "full_name", sum(F.col(f"d{i}") for i in range(1, 8)).alias("n"))
    assert as_bag(long.collect()) == as_bag(wide.collect())


def test_loads_split_every_row_once(spark, data_dir, scratch):
    from tallyhub.rules import loads

    folder = f"{data_dir}/odd"
    events, tickets, staff = (read_table(spark, folder, n) for n in ("bag_events", "tickets", "staff"))
    result = loads.load_bag_events(events, tickets, staff, f"{scratch}/t", f"{scratch}/q")
    assert result.accepted + result.rejected == events.dropDuplicates().count()
    assert spark.read.parquet(f"{scratch}/q").where(F.size("violations") == 0).count() == 0


def test_both_lost_bag_views_agree_on_complete_records(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    events = read_table(spark, folder, "bag_events")
    sorted_ids = events.where("stage = 'sorting'").select("luggage_id")
    # Keep only bags whose loading implies sorting, so "not loaded" and
    # "missing a stage" describe the same bags.
    loaded_unsorted = events.where("stage = 'loading'").select("luggage_id").join(sorted_ids, "luggage_id", "left_anti")
    valid = events.join(loaded_unsorted, "luggage_id", "left_anti")
    lost = baggage.lost_checkins(valid).select("luggage_id").distinct().count()
    qualifying = valid.where("stage = 'checkin' AND op = 'I'").join(
        valid.where("stage = 'sorting'").select("luggage_id").join(
            valid.where("stage = 'loading'").select("luggage_id"), "luggage_id"),
        "luggage_id", "left_anti").select("luggage_id").distinct().count()
    assert lost == qualifying


def test_distinct_estimates_stay_within_five_percent(spark, data_dir):
    from tallyhub.plans import estimates

    folder = f"{data_dir}/odd"
    headers = read_table(spark, folder, "order_headers")
    got = {r.territory_id: r.est_customers for r in estimates.approx_distinct_customers_per_territory(headers).collect()}
    exact = {r.territory_id: r.n for r in headers.where("territory_id IS NOT NULL").groupBy("territory_id")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    big = spark.range(200_000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919).alias("v"))
    for r in big.groupBy("g").agg(estimates.distinct_estimate("v").alias("e")).collect():
        assert abs(r.e - 200_000 / 3) <= 0.05 * 200_000 / 3


def test_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    from tallyhub.plans import estimates

    folder = f"{data_dir}/odd"
    headers = read_table(spark, folder, "order_headers")
    got = estimates.approx_order_value_median(headers).collect()
    values = {}
    for r in headers.where("territory_id IS NOT NULL").select("territory_id", F.year("order_date").alias("y"), "total_due").collect():
        values.setdefault((r.territory_id, r.y), []).append(r.total_due)
    assert len(got) == len(values)
    for r in got:
        vs = values[(r.territory_id, r.year)]
        share = sum(v <= r.median_due for v in vs) / len(vs)
        assert r.median_due in vs
        assert 0.49 - 1 / len(vs) <= share <= 0.51 + 1 / len(vs)


def test_frequent_products_cover_the_heavy_hitters(spark, data_dir):
    from tallyhub.plans import estimates

    details = read_table(spark, f"{data_dir}/odd", "order_details")
    n = details.count()
    counts = {r.product_id: r["count"] for r in details.groupBy("product_id").count().collect()}
    got = {r.product_id: r.est_lines for r in estimates.approx_top_products(details).collect()}
    assert {p for p, c in counts.items() if c >= 0.02 * n} <= set(got)
    assert all(counts[p] >= 0.01 * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.005 * n for p in got)


def test_weight_quantiles_are_within_one_percent_of_rank(spark, data_dir):
    from tallyhub.plans import estimates

    folder = f"{data_dir}/odd"
    events, tickets, flights = (read_table(spark, folder, n) for n in ("bag_events", "tickets", "flights"))
    got = estimates.approx_bag_weight_quantiles(events, tickets, flights).collect()
    rows = (
        baggage.checkins(events).where("weight IS NOT NULL").dropDuplicates()
        .join(tickets.select("ticket_id", "flight_id"), "ticket_id")
        .join(flights.select("flight_id", "airline_id"), "flight_id")
        .select("airline_id", "weight").collect()
    )
    weights = {}
    for r in rows:
        weights.setdefault(r.airline_id, []).append(r.weight)
    assert {r.airline_id for r in got} == set(weights)
    for r in got:
        ws = weights[r.airline_id]
        for value, q in ((r.p50, 0.5), (r.p90, 0.9)):
            share = sum(w <= value for w in ws) / len(ws)
            assert value in ws
            assert q - 0.01 - 1 / len(ws) <= share <= q + 0.01 + 1 / len(ws)
