"""Ranking, lists, pivots, id assignment and hierarchy walks."""

import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from tallyhub.operators import hierarchy
from tallyhub.operators.hierarchy import CycleError, transitive_closure, walk_levels
from tallyhub.operators.ids import consecutive_ids
from tallyhub.operators.joins import possible_members
from tallyhub.operators.ranking import (
    dense_rank_by_value,
    global_top_k_with_ties,
    top_k_with_ties,
)
from tallyhub.operators.reshape import ordered_list, pivot_counts


def test_top_k_with_ties_keeps_all_rows_of_the_k_best_values(spark):
    df = spark.createDataFrame([("g", v) for v in [9, 9, 8, 7, 7, 6]], "g string, v int")
    got = sorted(r.v for r in top_k_with_ties(df, ["g"], "v", 3).collect())
    assert got == [7, 7, 8, 9, 9]


def test_bottom_k_with_ties(spark):
    df = spark.createDataFrame([("g", v) for v in [3, 1, 1, 2]], "g string, v int")
    got = sorted(r.v for r in top_k_with_ties(df, ["g"], "v", 1, descending=False).collect())
    assert got == [1, 1]


def test_top_k_plan_limits_groups_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), (F.col("id") % 13).alias("v"))
    plan = top_k_with_ties(df, ["g"], "v", 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_dense_rank_by_value_equals_window_dense_rank(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 3), rng.randint(0, 5), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = {r.id: r.rank for r in dense_rank_by_value(df, ["g"], "v").collect()}
    for g in range(4):
        values = sorted({v for gg, v, _ in rows if gg == g}, reverse=True)
        for gg, v, i in rows:
            if gg == g:
                assert got[i] == values.index(v) + 1


def test_global_rank_by_value_has_no_partition(spark):
    df = spark.createDataFrame([(1, 5), (2, 3), (3, 5), (4, 1)], "id int, v int")
    got = {r.id: r.rank for r in dense_rank_by_value(df, [], "v").collect()}
    assert got == {1: 1, 3: 1, 2: 2, 4: 3}


def test_global_top_k_with_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([5, 5, 4, 3, 3, 2, None])], "id int, v int")
    got = sorted((r.v, r.rank) for r in global_top_k_with_ties(df, "v", 3).collect())
    assert got == [(3, 3), (3, 3), (4, 2), (5, 1), (5, 1)]


def test_ordered_list_orders_by_rank_then_numeric_id(spark):
    df = spark.createDataFrame([("g", 10, 1), ("g", 9, 1), ("g", 2, 2)], "g string, id long, rank int")
    got = df.groupBy("g").agg(ordered_list("id", ["rank", "id"]).alias("ids")).first().ids
    assert got == "9, 10, 2"


def test_pivot_fills_missing_cells_with_zero(spark):
    df = spark.createDataFrame([("a", 2, 1)], "name string, weekday int, n long")
    row = pivot_counts(df, "name", "weekday", list(range(1, 8)), "n", "d").first()
    assert [row[f"d{i}"] for i in range(1, 8)] == [0, 1, 0, 0, 0, 0, 0]


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_consecutive_ids_have_no_gaps_whatever_the_partitioning(spark, parts):
    rows = [(i, (i * 37) % 101) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long").repartition(parts)
    out = consecutive_ids(df, ["k", "id"], 1000, "new_id").collect()
    expected = {i: 1001 + n for n, (i, _) in enumerate(sorted(rows, key=lambda r: (r[1], r[0])))}
    assert {r.id: r.new_id for r in out} == expected


def edges_df(spark, edges, ended=()):
    rows = [(a, c, 1.0 + (a + c) % 3, None) for a, c in edges]
    rows += [(a, c, 1.0, "2020-01-01") for a, c in ended]
    return spark.createDataFrame(rows, "assembly_id long, component_id long, qty double, end_date string")


def test_walk_levels_counts_paths_through_shared_components(spark):
    edges = edges_df(spark, [(1, 2), (1, 3), (2, 4), (3, 4), (4, 5)], ended=[(1, 6)])
    current = edges.where(F.col("end_date").isNull())
    rows = walk_levels(current, 1, qty="qty").rows
    expanded = rows.withColumn("p", F.explode(F.sequence(F.lit(1).cast("long"), "paths")))
    got = sorted((r.assembly_id, r.component_id, r.level) for r in expanded.collect())
    assert got == [(1, 2, 0), (1, 3, 0), (2, 4, 1), (3, 4, 1), (4, 5, 2), (4, 5, 2)]


def brute_force_paths(edges, root, qty):
    out = []
    frontier = [(c, qty[(a, c)], 0) for a, c in edges if a == root]
    while frontier:
        nxt = []
        for node, q, level in frontier:
            out.append((node, q, level))
            nxt += [(c, q * qty[(a, c)], level + 1) for a, c in edges if a == node]
        frontier = nxt
    return out


def test_walk_levels_path_quantities_match_enumeration(spark):
    rng = random.Random(3)
    edges = sorted({(a, rng.randint(a + 1, 12)) for a in range(1, 12) for _ in range(2)})
    qty = {e: 1.0 + (e[0] + e[1]) % 3 for e in edges}
    rows = walk_levels(edges_df(spark, edges), 1, qty="qty").rows
    got = defaultdict(float)
    for r in rows.collect():
        got[r.component_id] += r.path_qty
    want = defaultdict(float)
    for node, q, _ in brute_force_paths(edges, 1, qty):
        want[node] += q
    assert dict(got) == pytest.approx(dict(want))


def test_walk_levels_raises_on_cycle(spark):
    edges = edges_df(spark, [(1, 2), (2, 3), (3, 2)])
    with pytest.raises(CycleError):
        walk_levels(edges, 1, qty="qty", max_level=20)


def bfs_closure(edges):
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for start in list(adj):
        seen = {}
        queue = deque((b, 1) for b in adj[start])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((n, d + 1) for n in adj[node])
        for node, d in seen.items():
            out[(start, node)] = d
    return out


def test_transitive_closure_matches_breadth_first_search_with_cycles(spark):
    rng = random.Random(11)
    edges = [(rng.randint(0, 15), rng.randint(0, 15)) for _ in range(30)] + [(3, 3)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {(r.a, r.b): r.depth for r in transitive_closure(df, "a", "b").collect()}
    assert got == bfs_closure(edges)


def test_closure_of_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    written = hierarchy._checkpoint
    monkeypatch.setattr(hierarchy, "_checkpoint", lambda df: rounds.append(1) or written(df))
    got = transitive_closure(spark.range(300).selectExpr("id AS a", "id + 1 AS b"), "a", "b")
    assert got.count() == 300 * 301 // 2 and got.where("depth <> b - a").isEmpty()
    assert len(rounds) <= 10


def test_possible_members_keeps_all_members_and_few_others(spark):
    keys = spark.createDataFrame([(k,) for k in (3, 500, None)], "k long")
    rows = spark.range(20000).select(F.col("id").alias("k"), F.lit("x").alias("payload"))
    kept = possible_members(rows, keys, "k")
    found = {r.k for r in kept.collect()}
    assert {3, 500} <= found and len(found) < 10 and kept.columns == ["k", "payload"]
    assert possible_members(rows, keys.limit(0), "k").count() == 0
    plan = kept._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning(k" not in plan
