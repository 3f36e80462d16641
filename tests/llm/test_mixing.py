import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhub.llm import mixing
from tallyhub.llm.words import word_hashes


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def learns(i):
    return i is not None and zlib.crc32(str(i).encode()) % 10 != 0


def test_base_scores_equal_brute_force(spark, documents, data_dir, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_WORDS", 5000)
    monkeypatch.setattr(mixing, "BLOCK_BYTES", 50_000)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    rows += [(None, "The the"), (9000, None), (9001, ""), (9002, "zzz unseen"), rows[0], (9003, "word " * 30000)]
    count = Counter(w for i, t in rows if learns(i) for w in words(t))
    total = sum(count.values())
    want = []
    for i, t in rows:
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words(t))
        want.append((i, not learns(i), len(words(t)), sum(w in count for w in words(t)), total, round(base, 4)))
    got = [(*r[:5], round(r.base_score, 4)) for r in mixing.score_texts(documents(rows)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_model_beats_word_counts_on_held_out_texts(spark, data_dir):
    got = mixing.score_texts(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"))
    r = got.where("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base"), F.max("score").alias("best")).first()
    assert r.base < r.model < 0 and r.best <= 0


def plain_scores(rows, step):
    """The model word by word and decision by decision, with one dictionary entry for each context."""
    n = Counter(w for i, t in rows if learns(i) for w in words(t))
    hashes = {w: int(mixing.END) if w is None else int(word_hashes(pa.array([w])).hashes[0]) for i, t in rows for w in words(t)}
    signed = {w: h - (1 << 64) if h >> 63 else h for w, h in hashes.items()}
    number = {w: k for k, w in enumerate(sorted((w for w in n if n[w] > 1), key=lambda w: (-n[w], signed[w])), 2)}
    once = sum(c == 1 for c in n.values())
    level_words = Counter()
    for w, c in n.items():
        level_words[number.get(w, 1).bit_length() - 1] += c
    level_bits = max(level_words).bit_length()

    runs, n_words, scores = defaultdict(list), 0, [0.0] * len(rows)
    for at, (i, text) in enumerate(rows):
        before = [number.get(None, 1)] * 3
        for w in words(text):
            k = number.get(w, 1)
            if k == 1:
                scores[at] += math.log10(0.5 if n[w] == 0 else 0.5 / once)
            level = k.bit_length() - 1
            path = format(level, f"0{level_bits}b") + format(k, "b")[1:]
            for depth, bit in enumerate(path):
                runs[n_words // step].append((at, learns(i), (path[:depth], depth < level_bits), int(bit), [tuple(before[:c]) for c in (1, 2, 3)]))
            before = [k, *before[:2]]
            n_words += 1
    seen = Counter((c, node, bit) for run in runs.values() for _, learnt, node, bit, contexts in run if learnt for c in contexts)

    def level_odds(path):
        total = [0.5, 0.5]
        for level, c in level_words.items():
            code = format(level, f"0{level_bits}b")
            if code.startswith(path):
                total[int(code[len(path)])] += c
        return math.log(total[1] / total[0])

    weights, outcomes = defaultdict(lambda: [0.4] * 4), Counter()
    for run in runs.values():
        done = []
        for at, learnt, node, bit, contexts in run:
            odds, gate = [level_odds(node[0]) if node[1] else 0.0], []
            for c in contexts:
                no, yes = (seen[c, node, b] - (learnt and bit == b) for b in (0, 1))
                odds.append(math.log(yes + 0.15) - math.log(no + 0.15))
                gate.append(sum(no + yes >= s for s in (1, 3, 16)))
            gate = tuple(gate)
            mixed = max(-12, min(12, sum(o * w for o, w in zip(odds, weights[gate], strict=True))))
            yes, place = 1 / (1 + math.exp(-mixed)), (gate, round(mixed * 4 / 3))
            came = outcomes[place, 1]
            refined = (yes + (came + 20 * yes) / (came + outcomes[place, 0] + 20)) / 2
            scores[at] += math.log10(refined if bit else 1 - refined)
            if learnt:
                done.append((gate, place, bit, yes, odds))
        slopes, bends = defaultdict(lambda: [0.0] * 4), defaultdict(lambda: [20.0] * 4)
        for gate, place, bit, yes, odds in done:
            outcomes[place, bit] += 1
            for k, o in enumerate(odds):
                slopes[gate][k] += (bit - yes) * o
                bends[gate][k] += yes * (1 - yes) * o * o
        for gate in slopes:
            weights[gate] = [w + 0.3 * a / b for w, a, b in zip(weights[gate], slopes[gate], bends[gate], strict=True)]
    return scores


def some_texts(n):
    rng = random.Random(3)
    return [(i, " ".join(rng.choice(["a b c", "c d", "e", "a b d", f"w{rng.randrange(40)}"]) for _ in range(rng.randrange(12)))) for i in range(n)]


@pytest.mark.parametrize("step", [20, 1 << 12])
def test_scores_equal_a_plain_version(spark, documents, monkeypatch, step):
    rows = [*some_texts(40), (None, "a b unseen"), (50, None), (51, "A B c")]
    if step == mixing.STEP_WORDS:
        got = [r.score for r in mixing.score_texts(documents(rows).coalesce(1)).collect()]
    else:
        # Within one process, so that the smaller step holds.
        monkeypatch.setattr(mixing, "STEP_WORDS", step)
        got = scores_in_process(rows)
    assert np.allclose(got, plain_scores(rows, step), atol=1e-4)


def scores_in_process(rows):
    n = Counter(w for i, t in rows if learns(i) for w in words(t))
    signed = {w: int(np.uint64(mixing.END if w is None else word_hashes(pa.array([w])).hashes[0]).astype(np.int64)) for w in n}
    number = {w: k for k, w in enumerate(sorted((w for w in n if n[w] > 1), key=lambda w: (-n[w], signed[w])), 2)}
    levels = np.bincount([number.get(w, 1).bit_length() - 1 for w in n], [n[w] for w in n]).astype(np.int64)
    vocabulary = mixing.Vocabulary(sum(n.values()), len(n), sum(c == 1 for c in n.values()), levels)
    numbers, before, text = [], [], []
    for at, (_, t) in enumerate(rows):
        last = [number[None]] * 3
        for w in words(t):
            numbers.append(number.get(w, 1))
            before.append(last)
            text.append(at)
            last = [numbers[-1], *last[:2]]
    learnt = np.array([learns(rows[at][0]) for at in text])
    logs = mixing.word_logs(np.array(numbers), list(np.array(before).T), learnt, vocabulary)
    logs += vocabulary.rare_logs(np.array([n[w] for _, t in rows for w in words(t)]))
    return np.bincount(text, logs)


def test_probabilities_of_all_next_words_sum_to_one():
    # Four lengths fill the tree of decisions, so the numbers 1 to 15 are all there is.
    vocabulary = mixing.Vocabulary(94, 15, 4, np.array([4, 40, 30, 20]))
    learnt = np.array([2, 3, 2, 5, 9, 2, 14])
    for before in ([2, 3, 4], [5, 5, 5]):
        total = 0.0
        for number in range(1, 16):
            numbers = np.append(learnt, number)
            contexts = [np.append(np.full(len(learnt), b), b) for b in before]
            total += 10 ** mixing.word_logs(numbers, contexts, np.arange(len(numbers)) < len(learnt), vocabulary)[-1]
        assert abs(total - 1) < 1e-6


def test_memory_follows_words_not_decisions():
    numbers = np.random.default_rng(1).integers(1, 1 << 15, 1 << 18)
    vocabulary = mixing.Vocabulary(len(numbers), 1 << 15, 9, np.bincount(np.frexp(numbers.astype(float))[1] - 1))
    before = [np.roll(numbers, k) for k in (1, 2, 3)]
    tracemalloc.start()
    mixing.word_logs(numbers, before, np.ones(len(numbers), bool), vocabulary)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 70e6


def test_packed_numbers_come_back():
    for values in ([], [0, 0], [1, 255, 256], [1 << 63, 5]):
        assert mixing._unpack(mixing._pack(np.array(values, np.uint64))).tolist() == values


def test_contexts_of_rare_words_are_learnt(documents):
    # 6,000 pairs of words, each pair in three texts, so no word is more frequent than another.
    pairs = [f"left{i} right{i}" for i in range(6000)]
    rows = [(i, " ".join(pairs[k : k + 20])) for i, k in enumerate([*range(0, 6000, 20)] * 3)]
    r = mixing.score_texts(documents(rows)).where("held_out").agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert r.model > 0.3 * r.base


def test_no_documents(documents):
    assert mixing.score_texts(documents([])).collect() == []
    assert len(mixing.score_texts(documents([(None, "never learnt")])).collect()) == 1
