import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhub.llm import jaccard
from tallyhub.llm.components import connected_components
from tallyhub.llm.words import Words


def brute_force(rows):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    smallest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), smallest[g]) for r, s, g in zip(rows, sets, group)), key=str)


def copies(rng, n, words, edits):
    base = [f"w{rng.randint(0, 3000)}" for _ in range(words)]
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(words)] = f"e{rng.randint(0, 9999)}"
        yield " ".join(text)


def test_groups_equal_brute_force(documents):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [t for n, words, edits in ((60, 120, 10), (40, 30, 2), (12, 400, 30), (25, 6, 1)) for t in copies(rng, n, words, edits)]
    texts += [f"{passage} " + next(copies(rng, 1, 25, 0)) for _ in range(60)]
    texts += [None, "", " \n", "A b", "a\tB ", "a b c", "one", "one", "long " * 20000, "x y z " * 9000]
    rng.shuffle(texts)
    rows = [*enumerate(texts), (None, "one"), (None, "unlike any other text"), (3, "one"), (5, texts[5])]
    got = jaccard.near_duplicates(documents(rows).repartition(3).withColumn("key", F.lit("x")))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows)


def test_sketches_rule_out_shared_passages_but_no_similar_set():
    rng = np.random.default_rng(8)
    pool = rng.integers(0, 1 << 63, 400_000).astype(np.uint64)
    cases = [(1, 1, 1), (9, 10, 9), (60, 70, 58), (500, 520, 470), (1000, 1030, 560), (3000, 3000, 1500), (150_000, 160_000, 140_000)]
    for n_a, n_b, shared in cases:
        hashes = np.concatenate([pool[:n_a], pool[n_a - shared : n_a - shared + n_b]])
        a, b = jaccard._sketches(Words(hashes, np.array([0, n_a, n_a + n_b]))).to_pylist()
        least, true = jaccard.least_difference(a, b), n_a + n_b - 2 * shared
        assert least == jaccard.least_difference(b, a) <= true
        if 500 < n_a < 100_000:
            assert 100 * (n_a + n_b - least) < 80 * (n_a + n_b + least)


def test_only_pairs_that_can_be_similar_move_whole_sets(documents, monkeypatch):
    rng = random.Random(6)
    texts = [" ".join([*(f"p{k // 2}_{i}" for i in range(470)), *(f"c{k % 2}_{i}" for i in range(90))]) for k in range(30)]
    texts += copies(rng, 2, 400, 3)
    moved, overlaps = [], jaccard._overlaps

    def counted(docs, levels, pairs):
        moved.append(pairs.count())
        return overlaps(docs, levels, pairs)

    monkeypatch.setattr(jaccard, "_overlaps", counted)
    rows = list(enumerate(texts))
    assert sorted(map(tuple, jaccard.near_duplicates(documents(rows)).collect()), key=str) == brute_force(rows)
    assert sum(moved) == 1


def test_no_documents(documents):
    assert jaccard.near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i + 1, i) for i in range(60)], [(9, 4), (4, 9), (7, 4), (2, 3), (11, 3)]])
def test_components(spark, links):
    root = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in links:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == root


def test_long_texts_just_below_the_threshold_stay_apart(documents):
    shared = " ".join(f"s{i}" for i in range(400_003))
    texts = [f"{shared} " + " ".join(f"{side}{i}" for i in range(50_001)) for side in "ab"]
    got = jaccard.near_duplicates(documents(texts)).collect()
    assert sorted(map(tuple, got)) == [(0, 450_000, 0), (1, 450_000, 1)]
