import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhub.llm import fingerprints as fp
from tallyhub.llm.words import common_hashes, hash_sets


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def edited(rng, text, share):
    return " ".join(f"e{rng.randrange(10**6)}" if rng.random() < share else w for w in text.split())


def made_up_texts(rng, n, words):
    return [" ".join(f"w{rng.randrange(5000)}" for _ in range(words)) for _ in range(n)]


def test_likeness_estimates_the_similarity(spark):
    rng = random.Random(5)
    pairs = [(t, edited(rng, t, share)) for t in made_up_texts(rng, 40, 300) for share in (0, 0.02, 0.1, 0.9)]
    pairs += [("", ""), (None, ""), ("", "one"), ("A b", "a  B"), ("x y " * 50000, "x y"), ("one two", "one two three")]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", fp.likeness(fp.fingerprint("a"), fp.fingerprint("b")))
    got = dict(map(tuple, frame.collect()))
    errors = np.array([got[i] - similarity(*p) for i, p in enumerate(pairs)])
    assert np.abs(errors).max() < 0.15 and abs(errors.mean()) < 0.01


def test_groups_equal_brute_force(documents):
    rng = random.Random(6)
    texts = []
    for base in made_up_texts(rng, 30, 80):
        texts += [base, base.upper()] + [edited(rng, base, 0.01) for _ in range(6)]
    passage = " ".join(f"p{i}" for i in range(60))
    texts += [f"{passage} {t}" for t in made_up_texts(rng, 40, 30)]
    texts += ["short text", "Short  text", None, "", "one"]
    rng.shuffle(texts)
    # Pairs right at the threshold may be missed; leave none of them in doubt.
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if shingles(texts[i]) and similarity(texts[i], texts[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = [*enumerate(texts), (None, texts[0])]
    got = fp.fingerprint_groups(documents(rows).repartition(3).withColumn("key", F.lit("x"))).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == dict(enumerate(group))
    assert [r.component_id for r in got if r.doc_id is None] == [None]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(4, "a b c d e f")] * 2])
def test_few_documents(documents, rows):
    assert [r.component_id for r in fp.fingerprint_groups(documents(rows)).collect()] == [i for i, _ in rows]


def test_common_hashes_counts_each_pair_by_itself(spark):
    texts = pa.array(["a b c d e f g", "b c d e f", "", None, "g g g g g g"])
    n, sets = hash_sets(texts)
    assert n.tolist() == [3, 1, 0, 0, 1]
    rows = [(bytes(a.as_py()), bytes(b.as_py())) for a in sets for b in sets]
    got = spark.createDataFrame(rows, "a binary, b binary").select(common_hashes("a", "b")).collect()
    assert [r[0] for r in got] == [len(shingles(a.as_py()) & shingles(b.as_py())) for a in texts for b in texts]
