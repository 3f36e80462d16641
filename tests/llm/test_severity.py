import random

import pytest
from pyspark.sql import functions as F

from tallyhub.llm.severity import grade_severity

# Made up for the test: invented insults among invented words.
INSULTS = [f"grobnik{i}" for i in range(8)]


def made_up(n, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(5, 80))]
        k = rng.randint(1, 8) if i % 5 == 0 else 0
        for insult in rng.sample(INSULTS, k):
            words.insert(rng.randint(0, len(words)), insult.upper() + ",")
        rows.append((i, " ".join(words), k))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, 1, int(k > 0)) for i, _, k in made_up(600) if i % 3]
    return spark.createDataFrame([*rows, (None, 1, 1), (1, 1, None), (2, 1, 0)], "doc_id long, quality int, toxic int")


def test_unlabelled_texts_are_graded(documents, labels):
    rows = made_up(600)
    got = {r.doc_id: r for r in grade_severity(documents([r[:2] for r in rows]), labels).collect()}
    unseen = [(got[i], k) for i, _, k in rows if i % 3 == 0]
    assert sum(r.toxic == (k > 0) for r, k in unseen) >= 0.97 * len(unseen)
    mild, severe = ([r.severity for r, k in unseen if k in ks] for ks in ((1, 2), (7, 8)))
    assert sum(severe) / len(severe) > sum(mild) / len(mild) + 1


def test_odd_rows_are_clean(documents, labels):
    rows = [r[:2] for r in made_up(600)] + [(900, None), (901, ""), (None, "plain text"), (902, "calm " * 30000)]
    got = grade_severity(documents(rows).withColumn("toxic", F.lit("x")), labels).where("doc_id >= 900 OR doc_id IS NULL").collect()
    assert len(got) == 4 and not any(r.toxic for r in got)


def test_without_toxic_examples_nothing_is_toxic(documents, labels):
    assert [r.toxic for r in grade_severity(documents(["a b"]), labels.limit(0)).collect()] == [False]
    assert grade_severity(documents([]), labels).collect() == []


def test_toxic_passages_are_found_in_long_texts(documents, labels):
    rows = made_up(600)
    rng = random.Random(9)
    clean = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(n)) for n in (2000, 20_000, 200_000)]
    passages = [t for _, t, k in rows if k >= 3][:5]
    long = [f"{around} {passage} {around}" for around in clean for passage in passages]
    got = {r.doc_id: r.toxic for r in grade_severity(documents([r[:2] for r in rows] + [*enumerate(long + clean, 1000)]), labels).collect()}
    assert all(got[1000 + i] for i in range(len(long)))
    assert not any(got[1000 + len(long) + i] for i in range(len(clean)))
