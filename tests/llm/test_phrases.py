import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyhub.llm import phrases


def brute_force(rows, min_count, top, depth=5):
    n, f = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, depth + 1) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    inner = {q for p, a in found.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1) if f[q := (p[0], *p[i : i + k])] <= a}
    out = []
    for (lang, *words), a in found.items():
        if (lang, *words) in inner:
            continue
        cuts = [(f[lang, *words[:k]], f[lang, *words[k:]], k) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * n[lang] // (x * y), k, x, y) for x, y, k in cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right, n[lang]))
    ranks = Counter()
    for lang, score, a, phrase, left, right, total in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= top:
            yield lang, ranks[lang], phrase.decode(), -a, left, right, total, -score


def made_up_rows():
    rng = random.Random(8)
    words = ["the", "of", "Ünder", "a b", "it", "x" * 70, "😀", "Über", "and", "to", "rare"]
    rows = []
    for lang in ("en", "fr", None, "und"):
        for _ in range(50):
            text = rng.choices(words, [40, 20, 9, 9, 9, 5, 5, 5, 4, 4, 1], k=rng.randint(0, 60))
            text.insert(rng.randint(0, len(text)), "A fixed passage of seven words here")
            rows.append((lang, "".join(w + rng.choice([" ", " ", "\t ", " ", ", ", ".\n"]) for w in text)))
    return rows + [("en", None), (None, None), ("de", ""), ("de", "of the " * 30000)] + rows[:5]


@pytest.mark.parametrize("limits", [{}, {"GROUP_SIZE": 50}, {"GROUP_SIZE": 300, "MOST_NUMBERED": 4}])
def test_phrases_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(phrases, name, value)
    rows = made_up_rows() if not limits else made_up_rows()[:120]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3).selectExpr("*", "'x' AS phrase", "1 AS n")
    got = phrases.collocations(docs, min_count=20, top=40)
    assert sorted(map(tuple, got.collect())) == list(brute_force(rows, 20, 40))


def test_only_phrases_of_hot_words_are_extended():
    hot = [np.sort(phrases._prefixes(np.array([[1], [2]], np.uint64), [])[0])]
    rows = np.array([[1, 2, 3], [1, 3, 2], [3, 1, 2], [2, 2, 0], [1, 0, 0]], np.uint64)
    assert phrases._extended(rows, hot).tolist() == [[1, 2], [2, 2]]
    hot.append(np.sort(phrases._prefixes(np.array([[1, 2], [2, 2]], np.uint64), hot)[0]))
    rows = np.array([[1, 2, 2], [1, 2, 1], [2, 2, 2], [2, 1, 2], [2, 2, 0]], np.uint64)
    assert phrases._extended(rows, hot).tolist() == [[1, 2, 2], [2, 2, 2]]


def test_no_documents(documents):
    assert phrases.collocations(documents([])).collect() == []
    assert phrases.collocations(documents(["seldom said words"])).collect() == []


def test_scores_are_exact_for_large_counts(spark):
    a, n, left, right = 10**13 + 7, 10**16 + 9, 10**14 + 3, 3 * 10**15 + 1
    frame = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long")
    assert frame.select(phrases.phrase_score("a", "n", "l", "r")).first()[0] == 1000 * a * n // (left * right)
