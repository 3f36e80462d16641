"""Score texts by online logistic mixing of bit predictors over hashed contexts.

Every word has a number by its rank among all words learnt from.  The number is
coded as yes-or-no decisions: first the length of the number in bits, then the
bits.  For each decision the one, two and three words before give a forecast
each, from hashed counts of what was decided there.  Weights mix the forecasts
logistically; a gate selects them by how often each context was seen.  The weights
are adjusted after every run of decisions, and so is a last stage that corrects
the mixed forecast by what came of similar ones.

Words are dealt to groups by the word before them, which keeps each context
together.  Every group has its own counts, weights and corrections, and the number of
groups follows the number of words, so what is learnt grows with the documents
while a task stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.languages import held_out
from tallyhub.llm.words import mix, text_bytes, text_runs, word_hashes
from tallyhub.operators.ids import consecutive_ids
from tallyhub.session import run_dir

END = np.uint64(0x0E4D)
BLOCK_BYTES = 8 << 20
GROUP_WORDS = 1 << 18
# Words learnt once or never share this number; the others follow by rank.
RARE = 1
CONTEXTS = 3
SLOT_BITS = 20
STEP_WORDS = 1 << 12
STRETCH = 1 << 12
# A gate goes by whether each context was seen never, once or twice, under 16 times, or more often.
SEEN_STEPS = (1, 3, 16)
GATES = 4**CONTEXTS
LEVELS = 33
# Added to the counts of both outcomes.
UNSEEN = np.float32(0.15)


def _pack(values: np.ndarray) -> bytes:
    """Compress whole numbers with their bytes sorted by rank, without those that are always zero."""
    values = np.ascontiguousarray(values).astype("<u8")
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + zstandard.compress(values.view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    values[:, : packed[0]] = planes.T
    return values.view("<u8").reshape(-1)


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' word hashes with an end mark after each text, and how many each text has; a slice of texts at a time."""
    found = [word_hashes(texts.slice(*run)) for run in text_runs(texts)]
    return np.concatenate([np.insert(f.hashes, f.first[1:], END) for f in found]), np.concatenate([np.diff(f.first) + 1 for f in found])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as places in the list of the block's different words, an end mark after each text."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for start, length in text_runs(batch.column("text"), BLOCK_BYTES):
            part = batch.slice(start, length)
            hashes, n_tokens = _hashed(part.column("text"))
            words, index = np.unique(hashes, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "block": [block], "doc_id": pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())), "held_out": [part.column("held_out").to_pylist()],
                "n_bytes": [np.diff(text_bytes(part.column("text"))[1])], "n_tokens": [n_tokens],
                "words": [_pack(words)], "index": [_pack(index)],
            })
            block += 1


def _block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every block's different words, and how often they are learnt there."""
    for row in (r for b in batches for r in b.to_pylist()):
        words, learnt = _unpack(row["words"]), np.repeat(~np.array(row["held_out"]), row["n_tokens"])
        own = np.bincount(_unpack(row["index"]).astype(np.int64)[learnt], minlength=len(words))
        yield pa.RecordBatch.from_pydict({"block": np.full(len(words), row["block"]), "place": np.arange(len(words)), "word": words.view(np.int64), "own": own})


@dataclass
class Vocabulary:
    """Sizes of what is learnt; ``level_words[k]`` counts the words whose number has ``k + 1`` bits."""

    tokens: int
    distinct: int
    once: int
    level_words: np.ndarray

    @property
    def level_bits(self) -> int:
        return (len(self.level_words) - 1).bit_length()

    def level_odds(self) -> np.ndarray:
        """Log odds of each decision on the length of a number; the last entry is for all others."""
        odds, bits = np.zeros(65), self.level_bits
        padded = np.zeros(1 << bits)
        padded[: len(self.level_words)] = self.level_words
        for depth in range(bits):
            no, yes = padded.reshape(1 << depth, 2, -1).sum(axis=2).T
            odds[1 << depth : 2 << depth] = np.log((yes + 0.5) / (no + 0.5))
        return odds

    def rare_logs(self, counts: np.ndarray) -> np.ndarray:
        """What a rare word adds: half of their share is for words never learnt, half for those learnt once."""
        return np.where(counts == 0, np.log10(0.5), np.where(counts == 1, np.log10(0.5 / max(self.once, 1)), 0.0))

    def most(self, number: np.ndarray) -> np.ndarray:
        """Upper bound of how often each number occurs: a rank allows no more than its part of all words."""
        by_level = self.level_words[np.frexp(number.astype(float))[1] - 1]
        return np.minimum(by_level, self.tokens // np.maximum(number - 1, 1))


def decisions(numbers: np.ndarray, contexts: np.ndarray, level_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each decision: place of its word, outcome, node in the tree of decisions, and slot in each context."""
    level = np.frexp(numbers.astype(float))[1].astype(np.int64) - 1
    length = level + level_bits
    word = np.repeat(np.arange(len(numbers)), length)
    depth = np.arange(len(word)) - np.repeat(np.cumsum(length) - length, length)
    of_level, level = depth < level_bits, level[word]
    value = np.where(of_level, level, numbers[word])
    left = np.where(of_level, level_bits, level + level_bits) - depth
    prefix = value >> left
    node = np.where(of_level, (1 << np.minimum(depth, 6)) | prefix, 64 + (prefix << 6 | level))
    spread = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    slots = np.empty((len(contexts), len(word)), np.int32)
    for of_context, hashes in zip(slots, contexts, strict=True):
        of_context[:] = ((hashes[word] ^ spread) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)
    return word, (value >> (left - 1)) & 1, node, slots


@dataclass
class Mixer:
    """Weights by gate, and what came of the mixed forecasts by gate and level."""

    weights: np.ndarray = field(default_factory=lambda: np.tile([0.4, *[0.4] * CONTEXTS], (GATES, 1)))
    outcomes: np.ndarray = field(default_factory=lambda: np.zeros((GATES * LEVELS, 2)))

    def step(self, odds: np.ndarray, gate: np.ndarray, outcome: np.ndarray, learnt: np.ndarray) -> np.ndarray:
        """Probability given to each outcome; then learn from those of the documents learnt from."""
        weights, mixed = self.weights.astype(np.float32), np.zeros(len(gate), np.float32)
        for k, forecast in enumerate(odds):
            mixed += forecast * weights[:, k][gate]
        mixed = np.clip(mixed, -12, 12)
        yes = 1 / (1 + np.exp(-mixed))
        place = gate * LEVELS + np.rint(mixed * np.float32(4 / 3)).astype(np.int64) + LEVELS // 2
        came = (self.outcomes[:, 1] / (self.outcomes.sum(axis=1) + 20)).astype(np.float32)
        still = (20 / (self.outcomes.sum(axis=1) + 20)).astype(np.float32)
        refined = (yes + came[place] + still[place] * yes) / 2
        self.outcomes += np.bincount((place * 2 + outcome)[learnt], minlength=self.outcomes.size).reshape(-1, 2)
        error, spread = (outcome - yes) * learnt, yes * (1 - yes) * learnt
        for k, forecast in enumerate(odds):
            slope, bend = np.bincount(gate, error * forecast, GATES), np.bincount(gate, spread * forecast**2, GATES)
            self.weights[:, k] += 0.3 * slope / (bend + 20)
        return np.where(outcome == 1, refined, 1 - refined)


def word_logs(numbers: np.ndarray, before: np.ndarray, learnt: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Decimal logarithm of each word number's probability after the words ``before`` it, nearest first.

    Counts come from the words with ``learnt``, each one's own decisions left out.
    """
    context, contexts = np.zeros(len(numbers), np.uint64), []
    for k, word in enumerate(before):
        context = mix(context * np.uint64(0x9E3779B97F4A7C15) + word.astype(np.uint64) + np.uint64(k + 1))
        contexts.append(context)
    contexts = np.stack(contexts)

    def runs() -> Iterator[tuple[np.ndarray, ...]]:
        for start in range(0, len(numbers), STEP_WORDS):
            run = slice(start, start + STEP_WORDS)
            word, outcome, node, slots = decisions(numbers[run], contexts[:, run], vocabulary.level_bits)
            yield word, outcome.astype(np.int8), np.minimum(node, 64), learnt[run][word], slots

    # Decisions are made out twice, as they take far more memory than the words.
    # The upper half of a slot counts yes, the lower half no.
    counts = np.zeros((CONTEXTS, 1 << SLOT_BITS), np.uint64)
    one = np.array([1, 1 << 32], np.uint64)
    for _, outcome, _, of_learnt, slots in runs():
        for of_context, slot in zip(counts, slots, strict=True):
            np.add.at(of_context, slot[of_learnt], one[outcome[of_learnt]])
    mixer, by_level, logs = Mixer(), vocabulary.level_odds().astype(np.float32), [np.empty(0)]
    for word, outcome, node, of_learnt, slots in runs():
        odds, gate = np.empty((CONTEXTS + 1, len(word)), np.float32), np.zeros(len(word), np.int8)
        odds[0] = by_level[node]
        own_yes = (of_learnt & (outcome == 1)).astype(np.float32)
        own_no = of_learnt.astype(np.float32) - own_yes
        for k, slot in enumerate(slots):
            seen = counts[k][slot]
            no = (seen & np.uint64(0xFFFFFFFF)).astype(np.float32) - own_no
            yes = (seen >> np.uint64(32)).astype(np.float32) - own_yes
            odds[k + 1] = np.log((yes + UNSEEN) / (no + UNSEEN))
            gate *= 4
            for least in SEEN_STEPS:
                gate += (no + yes >= least).view(np.int8)
        chances = mixer.step(odds, gate.astype(np.int64), outcome, of_learnt)
        logs.append(np.bincount(word, np.log10(chances), min(STEP_WORDS, len(numbers) - STEP_WORDS * (len(logs) - 1))))
    return np.concatenate(logs)


def _with_numbers(blocks: DataFrame, found: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The blocks with a number for every word, and each text's sums that need no context."""
    all_words = vocabulary.tokens + 0.1 * (vocabulary.distinct + 1)

    def place(block: pa.Table, found: pa.Table) -> pa.Table:
        row, index = block.to_pylist()[0], _unpack(block.column("index")[0].as_py()).astype(np.int64)
        at = found.column("place").to_numpy()
        n = np.bincount(index[np.repeat(~np.array(row["held_out"]), row["n_tokens"])], minlength=index.max() + 1)
        number = np.full(len(n), RARE)
        n[at], number[at] = found.column("n").to_numpy(), found.column("number").to_numpy()
        first = np.cumsum(row["n_tokens"]) - row["n_tokens"]
        sums = {"n_known": (n > 0).astype(np.int64), "base_score": np.log10((n + 0.1) / all_words), "rare_score": vocabulary.rare_logs(n)}
        out = block.select(["block", "doc_id", "held_out", "n_bytes", "n_tokens"])
        for name, values in sums.items():
            out = out.append_column(name, pa.array([np.add.reduceat(values[index], first)]))
        return out.append_column("numbers", pa.array([_pack(number[index])]))

    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        place, "block long, doc_id array<long>, held_out array<boolean>, n_bytes array<long>, n_tokens array<long>,"
        "n_known array<long>, base_score array<double>, rare_score array<double>, numbers binary")


def _groups(before: np.ndarray, block: int, vocabulary: Vocabulary, n_groups: int) -> np.ndarray:
    """The group of each of a block's words, by the word before it.

    A frequent word's followers go to several groups, a stretch of text at a time.
    """
    groups = np.empty(len(before), np.int32)
    for start in range(0, len(before), STRETCH):
        words = before[start : start + STRETCH]
        pieces = (1 + 8 * vocabulary.most(words) // GROUP_WORDS).astype(np.uint64)
        piece = mix(np.array([(start // STRETCH) + (block << 8)], np.uint64)) % pieces
        groups[start : start + STRETCH] = (mix(mix(words.astype(np.uint64)) + piece) >> np.uint64(32)) * np.uint64(n_groups) >> np.uint64(32)
    return groups


def _context_scores(numbered: DataFrame, vocabulary: Vocabulary, n_groups: int) -> DataFrame:
    """``block, texts, scores``: each group's part of the scores of the block's texts."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            numbers, n_tokens = _unpack(row["numbers"]).view(np.int64), np.array(row["n_tokens"])
            first = np.cumsum(n_tokens) - n_tokens

            def before(k: int, numbers=numbers, first=first, n_tokens=n_tokens) -> np.ndarray:
                # Before a text stand end marks, as its own last word is one.
                words = np.roll(numbers, k)
                for place in range(k):
                    words[first[n_tokens > place] + place] = numbers[-1]
                return words

            group = _groups(before(1), row["block"], vocabulary, n_groups)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            groups, spans = group[order[cuts]].astype(np.int64), [slice(a, b) for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True)]
            del group
            # One column at a time, as a block has many words.
            marked = np.repeat(np.arange(len(n_tokens)) * 2 + ~np.array(row["held_out"]), n_tokens)[order]
            columns = [[_pack(np.diff(marked[s], prepend=0)) for s in spans]]
            del marked
            for k in range(CONTEXTS + 1):
                column = before(k)[order]
                columns.append([_pack(column[s]) for s in spans])
            yield pa.RecordBatch.from_pydict({"group": groups, "block": np.full(len(spans), row["block"]), "words": [list(c) for c in zip(*columns, strict=True)]})

    def score(group: pa.Table) -> pa.Table:
        group = group.sort_by("block")
        parts = [np.stack([_unpack(c).astype(np.int64) for c in words]) for words in group.column("words").to_pylist()]
        # Differences within a text are 0, or 1 step of the mark; the sum restores them.
        texts = [np.cumsum(p[0]) for p in parts]
        numbers, *before = np.concatenate([p[1:] for p in parts], axis=1)
        logs = word_logs(numbers, before, np.concatenate(texts) % 2 == 1, vocabulary)
        found, scores = [], []
        for marked, of_part in zip(texts, np.split(logs, np.cumsum([len(t) for t in texts])[:-1]), strict=True):
            text = marked // 2
            first = np.flatnonzero(np.diff(text, prepend=-1))
            found.append(_pack(np.diff(text[first], prepend=0)))
            scores.append(np.add.reduceat(of_part, first).astype("<f4").tobytes())
        return pa.table({"block": group.column("block"), "texts": found, "scores": scores})

    dealt = numbered.select("block", "held_out", "n_tokens", "numbers").mapInArrow(deal, "group long, block long, words array<binary>")
    return dealt.groupBy("group").applyInArrow(score, "block long, texts binary, scores binary")


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every document by a model of nine tenths of them.

    Returns, for each row of ``docs``: ``doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score, bits_per_byte``.  Documents with
    ``held_out`` take no part in learning.  ``base_score`` is the decimal
    logarithm of the text's probability by word counts alone, ``score`` that by
    the model; for both, all words never learnt from are one word.  Null text
    counts as empty and is an end mark alone.  Repeated rows count as often as they
    occur, an empty table gives no rows, and other columns are not used.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "mixing")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    blocks = stored(docs.select(F.col("doc_id").cast("long"), held_out(10).alias("held_out"), "text").mapInArrow(
        _cut, "block long, doc_id array<long>, held_out array<boolean>, n_bytes array<long>, n_tokens array<long>, words binary, index binary"))
    asked = blocks.select("block", "held_out", "n_tokens", "words", "index").mapInArrow(_block_words, "block long, place long, word long, own long")
    counts = stored(asked.where("own > 0").groupBy("word").agg(F.sum("own").alias("n")))
    ranked = consecutive_ids(counts.where("n > 1"), [F.desc("n"), "word"], RARE, "number").select("word", "n", "number")
    known = ranked.unionByName(counts.where("n = 1").withColumn("number", F.lit(RARE).cast("long")))
    # A number has at most 63 bits, so this has at most 63 rows.
    levels = known.groupBy((F.length(F.bin("number")) - 1).alias("level")).agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).collect()
    level_words = np.zeros(1 + max((r.level for r in levels), default=0), np.int64)
    for r in levels:
        level_words[r.level] = r.tokens
    vocabulary = Vocabulary(int(level_words.sum()), sum(r.distinct for r in levels), int(level_words[0]), level_words)

    # A block knows by itself what it needs of its own words that were learnt once.
    found = asked.join(known, "word").where("n > 1 OR own = 0").select("block", "place", "n", "number")
    numbered = stored(_with_numbers(blocks, found, vocabulary))
    all_words = numbered.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    scores = _context_scores(numbered, vocabulary, 1 + all_words // GROUP_WORDS)

    def add(block: pa.Table, parts: pa.Table) -> pa.Table:
        row = {name: np.array(values[0]) for name, values in block.drop_columns(["block", "doc_id"]).to_pydict().items()}
        score = row["rare_score"]
        for texts, part in zip(parts.column("texts").to_pylist(), parts.column("scores").to_pylist(), strict=True):
            score[np.cumsum(_unpack(texts).astype(np.int64))] += np.frombuffer(part, "<f4")
        return pa.table({
            "doc_id": pa.array(block.column("doc_id")[0].as_py(), pa.int64()), "held_out": row["held_out"], "n_tokens": row["n_tokens"], "n_known": row["n_known"],
            "train_tokens": np.full(len(score), vocabulary.tokens), "base_score": row["base_score"], "score": score,
            "bits_per_byte": -score / np.log10(2) / np.maximum(row["n_bytes"], 1),
        })

    return numbered.drop("numbers").groupBy("block").cogroup(scores.groupBy("block")).applyInArrow(
        add, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
