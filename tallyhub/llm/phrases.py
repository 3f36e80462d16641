"""Mine collocations: phrases of a few words that occur together far more often than apart.

Phrases are counted in suffix trees cut off at the length of the longest phrase.
The trees are partitioned vertically: the places where a phrase can start are
grouped by the first words found there.  A prefix that occurs too often for one
group's memory is extended by the next word until its parts fit.  Every group's
subtree is built by itself from sorted word sequences, and the count of each
phrase is the total of the leaves below its node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.llm.words import BETWEEN_BLANKS, mix, span_hashes, text_bytes, text_slices, word_spans
from tallyhub.session import run_dir

PHRASE_ENDS = np.zeros(256, bool)
PHRASE_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = BETWEEN_BLANKS & ~PHRASE_ENDS

# The most frequent words get small numbers, which travel in fewer bytes.
MOST_NUMBERED = 1 << 20
# Word sequences that a group, and a task between two outputs, hold in memory.
GROUP_SIZE = 1 << 19
# Hot prefixes stay fewer than this times the phrase length, whatever the input.
MOST_HOT = 1 << 20
_KEY = np.uint64(1 << 63)


class _Pieces:
    """The words of a batch of texts: a key for language and word, and the piece each stands in."""

    def __init__(self, batch: pa.RecordBatch):
        self.raw, offsets = text_bytes(batch.column("text"))
        self.start, self.end = word_spans(self.raw, offsets, IN_WORD) if len(self.raw) else (np.empty(0, np.int64),) * 2
        text = np.searchsorted(offsets, self.start, "right") - 1
        langs = batch.column("lang").fill_null("und").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[text]
        salts = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest()) for lang in self.langs.to_pylist()]
        self.keys = mix(span_hashes(self.raw, self.start, self.end) ^ np.array(salts, np.uint64)[self.lang]) | _KEY
        self.piece = np.cumsum(PHRASE_ENDS[self.raw], dtype=np.int64)[self.start] + text


def _word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, key, n`` for every word of every language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "word", "key", "n"]

        def combined(tables: list[pa.Table]) -> pa.Table:
            return pa.concat_tables(tables).group_by(names[:3], use_threads=False).aggregate([("n", "sum")]).rename_columns(names)

        tables, size = [], 0
        for part in (s for b in batches for s in text_slices(b)):
            found = _Pieces(part)
            keys, first, n = np.unique(found.keys, return_index=True, return_counts=True)
            raw = found.raw.tobytes().lower()
            words = [raw[a:b] for a, b in zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)]
            langs = found.langs.take(pa.array(found.lang[first])).cast(pa.string())
            tables.append(pa.table([langs, pa.array(words, pa.binary()).cast(pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], names=names))
            size += len(keys)
            if size > GROUP_SIZE:
                tables = [combined(tables)]
                if len(tables[0]) > GROUP_SIZE // 2:
                    yield from tables.pop().to_batches()
                size = sum(map(len, tables))
        if tables:
            yield from combined(tables).to_batches()

    counts = docs.select("lang", "text").mapInArrow(count, "lang string, word string, key long, n long")
    return counts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


class _Numbering:
    """Numbers for the most frequent words; all others that may be in a phrase go by their key."""

    def __init__(self, keys: np.ndarray, complete: bool):
        self.by_number = np.concatenate([np.zeros(1, np.uint64), keys])
        self.numbers = np.argsort(keys).astype(np.uint64)
        self.sorted = keys[self.numbers.astype(np.int64)]
        self.complete = complete

    def encode(self, keys: np.ndarray) -> np.ndarray:
        """One value for each key; 0 for words too rare to be in a phrase."""
        if not len(self.sorted):
            return np.zeros(len(keys), np.uint64)
        at = np.minimum(np.searchsorted(self.sorted, keys), len(self.sorted) - 1)
        return np.where(self.sorted[at] == keys, self.numbers[at] + np.uint64(1), np.uint64(0) if self.complete else keys)

    def decode(self, values: np.ndarray) -> np.ndarray:
        return np.where(values >= _KEY, values, self.by_number[np.where(values >= _KEY, 0, values).astype(np.int64)])


def _sequences(docs_part: pa.RecordBatch, numbering: _Numbering, depth: int) -> Iterator[np.ndarray]:
    """The next ``depth`` words from every place where a phrase can start, a row each, 0 after its end."""
    found = _Pieces(docs_part)
    values = np.concatenate([numbering.encode(found.keys), np.zeros(depth, np.uint64)])
    piece = np.concatenate([found.piece, np.full(depth, -1)])
    for first in range(0, len(found.keys), GROUP_SIZE):
        at = np.arange(first, min(first + GROUP_SIZE, len(found.keys)))
        at = at[(values[at] > 0) & (values[at + 1] > 0) & (piece[at] == piece[at + 1])]
        rows = np.zeros((len(at), depth), np.uint64)
        inside = np.ones(len(at), bool)
        for k in range(depth):
            inside &= (piece[at + k] == piece[at]) & (values[at + k] > 0)
            rows[:, k] = np.where(inside, values[at + k], np.uint64(0))
        yield rows


def _combined(rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort word sequences and add the counts of equal ones."""
    order = np.lexsort(rows.T[::-1])
    rows, counts = rows[order], counts[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return rows[new], np.add.reduceat(counts, np.flatnonzero(new)) if len(rows) else counts


def _prefixes(rows: np.ndarray, hot: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each row's shortest prefix that is not hot, and tell its length; one more than the row's if all are."""
    hashes, length, inside = np.zeros(len(rows), np.uint64), np.ones(len(rows), np.int64), np.ones(len(rows), bool)
    for k in range(rows.shape[1]):
        hashes = np.where(inside, mix(hashes * np.uint64(0x9E3779B97F4A7C15) + rows[:, k]), hashes)
        if k >= len(hot) or not len(hot[k]):
            break
        inside &= np.isin(hashes, hot[k])
        length += inside
    return hashes, length


def _extended(rows: np.ndarray, hot: list[np.ndarray]) -> np.ndarray:
    """Beginnings, one word longer than the longest hot prefixes, that may be hot themselves.

    A phrase is no more frequent than its parts, so it must be hot both without its last
    and without its first word.
    """
    length = len(hot) + 1
    rows = rows[_prefixes(rows, hot)[1] == length][:, :length]
    return rows[_prefixes(rows[:, 1:], hot)[1] == length]


def _hot_prefixes(docs: DataFrame, numbering, depth: int, limit: int, first: np.ndarray) -> tuple[list[np.ndarray], list[tuple]]:
    """Prefixes that occur more than ``limit`` times: hashes by length, and those of two words or more with their counts."""
    hot, counted = [np.sort(_prefixes(first[:, None], [])[0])], []
    while len(hot[-1]) and len(hot) < depth - 1:
        length = len(hot) + 1

        def extend(batches: Iterator[pa.RecordBatch], hot=tuple(hot), length=length) -> Iterator[pa.RecordBatch]:
            kept, counts = np.empty((0, length), np.uint64), np.empty(0, np.int64)

            def output() -> pa.RecordBatch:
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(kept) + 1, dtype=np.int32) * length), pa.array(kept.view(np.int64).reshape(-1)))
                return pa.RecordBatch.from_arrays([values, pa.array(counts)], names=["prefix", "n"])

            for part in (s for b in batches for s in text_slices(b)):
                for rows in _sequences(part, numbering.value, depth):
                    rows = _extended(rows, list(hot))
                    kept, counts = _combined(np.concatenate([kept, rows]), np.concatenate([counts, np.ones(len(rows), np.int64)]))
                if len(kept) > GROUP_SIZE:
                    yield output()
                    kept, counts = kept[:0], counts[:0]
            yield output()

        found = docs.select("lang", "text").mapInArrow(extend, "prefix array<long>, n long").groupBy("prefix").agg(F.sum("n").alias("n"))
        rows = [(r.prefix, r.n) for r in found.where(F.col("n") > limit).toLocalIterator()]
        counted += rows
        values = np.array([r[0] for r in rows], np.int64).reshape(-1, length).view(np.uint64)
        hot.append(np.sort(_prefixes(values, hot)[0]))
    return hot, counted


def phrase_counts(docs: DataFrame, words: DataFrame, max_words: int = 5, min_count: int = 100) -> DataFrame:
    """``keys, a``: every phrase of 2 to ``max_words`` words found ``min_count`` times, as keys of ``words``."""
    spark = docs.sparkSession
    frequent = words.where(F.col("n") >= min_count).select("key", "n")
    top = frequent.orderBy(F.desc("n"), "key").limit(MOST_NUMBERED).toArrow()
    keys, n = top["key"].to_numpy().view(np.uint64), top["n"].to_numpy()
    numbering = spark.sparkContext.broadcast(_Numbering(keys, len(keys) < MOST_NUMBERED))
    total = words.agg(F.sum("n")).first()[0] or 0
    limit = max(GROUP_SIZE, total // MOST_HOT)
    hot, counted = _hot_prefixes(docs, numbering, max_words, limit, np.flatnonzero(n > limit).astype(np.uint64) + np.uint64(1))
    groups = 1 + total // GROUP_SIZE

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def output(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            rows, counts = _combined(np.concatenate(parts), np.ones(sum(map(len, parts)), np.int64))
            group = (_prefixes(rows, hot)[0] % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order], prepend=-1))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(order)], strict=True) if len(cuts) else ():
                at = order[a:b]
                packed = pa.compress(np.concatenate([rows[at].T, counts[at].view(np.uint64)[None]]).tobytes(), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pydict({"group": pa.array([group[at[0]]]), "size": pa.array([b - a]), "rows": pa.array([packed], pa.binary())})

        parts, size = [], 0
        for part in (s for b in batches for s in text_slices(b)):
            for rows in _sequences(part, numbering.value, max_words):
                parts.append(rows)
                size += len(rows)
                if size >= GROUP_SIZE:
                    yield from output(parts)
                    parts, size = [], 0
        if size:
            yield from output(parts)

    def subtree(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves, counts, merged = [np.empty((0, max_words), np.uint64)], [np.empty(0, np.int64)], GROUP_SIZE
        for batch in batches:
            for size, packed in zip(batch.column("size").to_pylist(), batch.column("rows").to_pylist(), strict=True):
                block = np.frombuffer(pa.decompress(packed, size * 8 * (max_words + 1), "zstd"), np.uint64).reshape(-1, size)
                leaves.append(block[:-1].T)
                counts.append(block[-1].view(np.int64))
                if sum(map(len, leaves)) > 2 * merged:
                    leaves, counts = ([x] for x in _combined(np.concatenate(leaves), np.concatenate(counts)))
                    merged = max(merged, len(leaves[0]))
        rows, totals = _combined(np.concatenate(leaves), np.concatenate(counts))
        new = np.ones(rows.shape, bool)
        new[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
        for length in range(2, max_words + 1):
            node = np.flatnonzero(new[:, length - 1])
            if not len(node):
                continue
            below = np.add.reduceat(totals, node)
            # Nodes of hot prefixes are spread over groups, and already counted.
            whole = _prefixes(rows[node, :length], hot)[1] <= length
            kept = whole & (below >= min_count) & (rows[node, length - 1] > 0)
            phrases = numbering.value.decode(rows[node[kept], :length]).view(np.int64)
            offsets = pa.array(np.arange(len(phrases) + 1, dtype=np.int32) * length)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(phrases.reshape(-1))), pa.array(below[kept])], names=["keys", "a"])

    trees = docs.select("lang", "text").mapInArrow(grouped, "group long, size long, rows binary")
    found = trees.groupBy("group").applyInArrow(subtree, "keys array<long>, a long")
    known = [(numbering.value.decode(np.array(prefix, np.int64).view(np.uint64)).view(np.int64).tolist(), a) for prefix, a in counted]
    return found.union(spark.createDataFrame(known, "keys array<long>, a long"))


def phrase_score(a: str, n: str, left: str, right: str) -> Column:
    """How many thousandths of the expected count a phrase has, rounded down: ``1000 * a * n / (left * right)``."""
    return F.expr(f"CAST(1000 * CAST({a} AS DECIMAL(17, 0)) * CAST({n} AS DECIMAL(17, 0)) AS DECIMAL(38, 0)) DIV (CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0)))")


def collocations(docs: DataFrame, max_words: int = 5, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of every language.

    Returns ``lang, rank, phrase, a, l, r, n, score``.  Texts are lower-cased
    (``A-Z``) and cut into pieces at ``.,;:!?`` and line ends, pieces into words at
    blanks and tabs.  A phrase has 2 to ``max_words`` words of one piece and occurs
    ``a`` times, at least ``min_count``.  ``n`` counts all words of the language.  A
    phrase is cut in two where its score, ``phrase_score`` of the counts ``l`` and
    ``r`` of its parts, is lowest (of equal cuts, at the first).  Phrases that occur
    only inside one longer phrase are left out.  Ranks follow the score, then ``a``,
    both descending, then the phrase.

    A null language is ``und``, null text is empty, repeated rows count each time,
    and an empty table gives no rows.  Other columns are not read.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame) -> DataFrame:
        path = run_dir(spark, "phrases")
        frame.write.parquet(path)
        return spark.read.parquet(path)

    words = stored(_word_counts(docs))
    phrases = stored(phrase_counts(docs, words, max_words, min_count))
    length = F.size("keys")

    parts = phrases.union(words.where(F.col("n") >= min_count).select(F.array("key"), "n"))
    cuts = phrases.select("keys", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")).select(
        F.col("keys").alias("whole"), "a", "k", F.slice("keys", 1, F.col("k")).alias("first"), F.slice("keys", F.col("k") + 1, length - F.col("k")).alias("rest")
    )
    cuts = cuts.join(parts.select(F.col("keys").alias("first"), F.col("a").alias("l")), "first").join(parts.select(F.col("keys").alias("rest"), F.col("a").alias("r")), "rest")

    # A phrase inside a longer one that is as frequent is also inside one with a single word more.
    inner = phrases.where(length > 2).select(F.explode(F.array(F.slice("keys", 1, length - 1), F.slice("keys", 2, length - 1))).alias("keys"), "a")
    inner = inner.groupBy("keys").agg(F.max("a").alias("longer"))
    kept = phrases.join(inner, "keys", "left").where("longer IS NULL OR longer < a").select("keys")

    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    spelled = kept.select("keys", F.posexplode("keys").alias("at", "key")).join(words.select("key", "lang", "word"), "key")
    spelled = spelled.groupBy("keys").agg(F.min("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
    spelled = spelled.select("keys", "lang", F.array_join("words.word", " ").alias("phrase")).join(totals, "lang")

    scored = cuts.withColumnRenamed("whole", "keys").join(spelled, "keys").withColumn("score", phrase_score("a", "n", "l", "r"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return lowest.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
