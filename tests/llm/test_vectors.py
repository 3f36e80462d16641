import numpy as np
import pytest

from tallyhub.llm import vectors


def brute_force(rows):
    good = [v is not None and len(v) > 0 and None not in v and np.isfinite(v).all() and np.any(v) and l is not None for _, v, l in rows]
    group, links = list(range(len(rows))), [0] * len(rows)
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows[:i]):
            if good[i] and good[j] and la == lb and len(a) == len(b):
                a64, b64 = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if a64 @ b64 / np.linalg.norm(a64) / np.linalg.norm(b64) >= 0.98:
                    links[i] += 1
                    links[j] += 1
                    old, new = group[i], group[j]
                    group = [new if g == old else g for g in group]
    out = []
    for row, n, g in zip(rows, links, group):
        smallest = min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
        out.append((row[0], n, smallest, row[0] == smallest))
    return sorted(out, key=str)


@pytest.mark.parametrize("cell_rows", [8, 60, 2048])
def test_links_equal_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vectors, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(7)
    base = rng.normal(size=(12, 6))
    near = [base[rng.integers(12)] + rng.normal(size=6) * rng.choice([0.02, 0.1, 0.3]) for _ in range(300)]
    rows = [(i, v.tolist(), int(rng.integers(2))) for i, v in enumerate(near)]
    rows += [(400 + i, rows[0][1], rows[0][2]) for i in range(30)] + [(450, [2 * x for x in rows[0][1]], rows[0][2])]
    rows += [(500, None, 0), (501, [0.0] * 6, 0), (502, [float("nan")] * 6, 0), (503, [1.0, None], 0), (504, rows[0][1], None)]
    rows += [(505, [float("inf")] * 6, 0), (506, [], 0), (507, [1.0], 0), (508, [2.0], 0), (None, rows[1][1], rows[1][2]), rows[2]]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    assert sorted(map(tuple, vectors.vector_links(frame.repartition(3)).collect()), key=str) == brute_force(rows)


def test_no_vectors(spark):
    assert vectors.vector_links(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
