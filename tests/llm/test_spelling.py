import random
import re
from collections import Counter

import pytest

from tallyhub.llm import spelling


def edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[k + (len(a) >= len(b)) :] == b[k + (len(b) >= len(a)) :]


def brute_force(texts):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = {w: c for w, c in Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t)).items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if edit_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def test_variants_equal_brute_force(documents):
    rng = random.Random(3)
    # Made-up words and misspellings of them, among them some longer than two whole chunks.
    words = ["".join(rng.choice("abéÿ") for _ in range(rng.randint(4, 7))) for _ in range(150)]
    words += ["".join(rng.choice("abcdef") for _ in range(n)) for n in (24, 25, 26, 40, 300) for _ in range(3)]
    for word in words[-20:] * 4:
        k = rng.randrange(len(word))
        words.append(word[:k] + rng.choice(["", "x", word[k] + "y"]) + word[k + 1 :])
    texts = [rng.choice([" ", ", ", "一", "\n1"]).join(rng.choices(words, [1 / (i % 50 + 1) for i in range(len(words))], k=60)) for _ in range(60)]
    texts += [None, "", "123 .", " ".join(words).upper(), " ".join(words), " ".join(words)]
    got = spelling.spelling_variants(documents(texts).repartition(3))
    assert sorted(map(tuple, got.select("word", "form", "root", "n", "n_near", "form_n").collect())) == brute_force(texts)


def test_chains_of_forms_lead_to_one_root(documents):
    chain = ["aaaaaaaa"[:k] + "bbbbbbbb"[k:] for k in range(9)]
    texts = [" ".join([word] * (3 * 2**k)) for k, word in enumerate(chain)]
    got = spelling.spelling_variants(documents(texts)).collect()
    assert {r.word: r.root for r in got} == dict.fromkeys(chain, "aaaaaaaa")


def test_long_texts_are_read_in_parts(documents, monkeypatch):
    text = "spelling variants " * 2000 + "x" * 9000
    whole = [w for part in spelling.letter_runs(text) for w in part]
    monkeypatch.setattr(spelling, "PART", 1000)
    parts = list(spelling.letter_runs(text))
    assert len(parts) > 30 and [w for part in parts for w in part] == whole


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, "short rare words")]])
def test_nothing_to_group(documents, rows):
    assert spelling.spelling_variants(documents(rows)).collect() == []


def test_words_with_a_common_beginning_are_not_all_compared(spark):
    rng = random.Random(4)
    words = sorted({"abcd" + "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(4)) for _ in range(400)})
    assert spelling._candidates(spark.createDataFrame([(w, 3) for w in words], "word string, n long")).count() < 25 * len(words)
