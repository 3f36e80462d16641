import random

from pyspark.sql import functions as F

from tallyhub.llm.lines import dedupe_lines


def within_one_edit(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    return start + end >= max(len(a), len(b)) - 1


def brute_force(rows, min_words):
    lines = [(i is None, i or 0, k, line.split()) for i, t in rows if t is not None for k, line in enumerate(t.split("\n"))]
    out = []
    for i, t in rows:
        kept = []
        for k, line in enumerate((t or "").split("\n")):
            words = line.split()
            earlier = [w for *at, w in lines if tuple(at) < (i is None, i or 0, k)]
            if not words or not any(w == words or (min(len(w), len(words)) >= min_words and within_one_edit(w, words)) for w in earlier):
                kept.append(line)
        out.append((i, None if t is None else "\n".join(kept)))
    return sorted(out, key=str)


def test_lines_equal_brute_force(documents):
    rng = random.Random(8)
    bases = [[f"w{rng.randint(0, 9)}" for _ in range(n)] for n in (3, 7, 8, 9, 9, 10, 15, 30)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(1, 5)):
            words = list(rng.choice(bases))
            for _ in range(rng.randint(0, 2)):
                k = rng.randrange(len(words))
                words[k : k + rng.randint(0, 1)] = [f"x{rng.randint(0, 2)}"] * rng.randint(0, 1)
            lines.append(rng.choice([" ", "  "]).join(words))
        rows.append((i, "\n".join(lines)))
    parts = [" | ".join(order) for order in ("ABCDE", "ACBDE", "ACBDF", "BAABC", "ABBAC", "ABBAD")]
    rows += [(70 + i, line) for i, line in enumerate(parts)]
    rows += [(90, None), (91, ""), (92, "\n\n"), (None, rows[3][1]), (93, "very long " * 20000), (94, "very long " * 20000 + "line")]
    got = dedupe_lines(documents(rows).repartition(3).withColumn("n_removed", F.lit("x"))).select("doc_id", "text").collect()
    assert sorted(map(tuple, got), key=str) == brute_force(rows, 8)


def test_repeated_rows_are_treated_alike(documents):
    got = dedupe_lines(documents([(1, "a b\nc"), (1, "a b\nc"), (2, "c\nd")])).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got) == [(1, "a b\nc", 0), (1, "a b\nc", 0), (2, "d", 1)]
    assert dedupe_lines(documents([])).collect() == []


def test_no_python_in_the_plan(documents):
    plan = dedupe_lines(documents(["a"]))._jdf.queryExecution().toString()
    assert not any(word in plan for word in ("Python", "Pandas", "Arrow"))
