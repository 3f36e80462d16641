"""Pack tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the packing, and there
are at most ``capacity`` lengths.  So the plan is worked out on those counts,
whatever the number of documents: first a dominance reduction in the manner of
Martello and Toth permanently fixes sets of pieces that no other filling of
their sequence can beat, then the remaining pieces are packed best-fit, longest
first.  Sequences with equal filling are handled as one range of numbers.  The
pieces then find their places in the plan in parallel, by their length and
their running number within it.
"""

from __future__ import annotations

import base64
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.llm.words import text_slices
from tallyhub.session import run_dir

# How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


class PackingPlan:
    """Places for pieces counted by length: ``counts[w]`` pieces of ``w`` tokens.

    Each place is one range of sequences that take ``repeat`` pieces of one
    length each, from ``offset`` on.  Sequence count and places follow from the
    counts alone, so equal inputs give equal plans.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = np.zeros(capacity + 1, np.int64)
        for length, n in counts.items():
            self.left[length] = n
        self._placed = np.zeros(capacity + 1, np.int64)
        self._places: list[tuple[int, int, int, int, int]] = []
        self.n_sequences = 0
        total = np.concatenate([[0], np.cumsum(self.left)[:-1]])
        self.n_fixed = self._fix_dominant_sets()
        self._best_fit()
        self.first_of_length = total
        places = sorted((total[length] + rank, seq, repeat, offset, length) for length, rank, seq, repeat, offset in self._places)
        self.places = np.array(places, np.int64).reshape(-1, 5)

    def _place(self, length: int, first_sequence: int, n: int, offset: int, repeat: int = 1) -> None:
        """Put ``repeat`` pieces of ``length`` into each of ``n`` sequences."""
        self._places.append((length, int(self._placed[length]), first_sequence, repeat, offset))
        self._placed[length] += n * repeat
        self.left[length] -= n * repeat

    def _fix(self, lengths: tuple[int, ...]) -> None:
        """Close as many sequences made of exactly these lengths as the pieces left allow."""
        n = min(int(self.left[w]) // lengths.count(w) for w in lengths)
        offset = 0
        for w in lengths:
            self._place(w, self.n_sequences, n, offset)
            offset += w
        self.n_sequences += n

    def _fix_dominant_sets(self) -> int:
        """Fix the sets that dominate every other filling around their head piece."""
        for head in range(self.capacity, 0, -1):
            while self.left[head] and (best := self._dominant_set(head)):
                self._fix(best)
        return self.n_sequences

    def _dominant_set(self, head: int) -> tuple[int, ...] | None:
        """A filling for a sequence with a ``head`` piece that is at least as good as any other.

        A filling dominates when every other one can be exchanged for it piece
        by piece: the largest piece that fits dominates if no two fit or if it
        fills the sequence; two pieces dominate if no three fit and no other
        pair exceeds them in its smaller piece.
        """
        room = self.capacity - head
        others = self.left[: room + 1].copy()
        if head <= room:
            others[head] -= 1
        sizes = np.flatnonzero(others)
        if not len(sizes):
            return (head,)
        smallest = np.repeat(sizes[:3], np.minimum(others[sizes[:3]], 3))[:3]
        largest = int(sizes[-1])
        if largest == room or len(smallest) < 2 or smallest[:2].sum() > room:
            return (head, largest)
        if len(smallest) == 3 and smallest.sum() <= room:
            return None
        at = np.searchsorted(sizes, room - sizes, side="right") - 1
        partner = np.where(at >= 0, sizes[at], 0)
        alone = (partner == sizes) & (others[sizes] < 2)
        partner = np.where(alone, np.where(at > 0, sizes[at - 1], 0), partner)
        pair_sum = np.where(partner > 0, sizes + partner, 0)
        if largest >= pair_sum.max():
            return (head, largest)
        if pair_sum[-1] < pair_sum.max():
            return None
        second = int(partner[-1])
        others[largest] -= 1
        larger = np.flatnonzero(others[second + 1 :])[:2] + second + 1
        between = np.repeat(larger, np.minimum(others[larger], 2))[:2]
        if len(between) < 2 or between.sum() > room:
            return (head, largest, second)
        return None

    def _best_fit(self) -> None:
        """Longest pieces first, each into the fullest sequence that has room for it."""
        open_by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length in range(self.capacity, 0, -1):
            for room in sorted(r for r in open_by_room if r >= length):
                while self.left[length] and open_by_room[room]:
                    first, n = open_by_room[room].pop()
                    self._fill(open_by_room, length, room, first, n)
                if not open_by_room[room]:
                    del open_by_room[room]
                if not self.left[length]:
                    break
            if self.left[length]:
                n = -(-int(self.left[length]) // (self.capacity // length))
                first, self.n_sequences = self.n_sequences, self.n_sequences + n
                self._fill(open_by_room, length, self.capacity, first, n)

    def _fill(self, open_by_room: dict, length: int, room: int, first: int, n: int) -> None:
        """Fill the sequences ``first`` to ``first + n - 1`` one after another with pieces of ``length``."""
        repeat = room // length
        full = min(n, int(self.left[length]) // repeat)
        rest = int(self.left[length]) - full * repeat if full < n else 0
        for begin, count, times in ((first, full, repeat), (first + full, min(rest, 1), rest)):
            if count:
                self._place(length, begin, count, self.capacity - room, times)
                if room > times * length:
                    open_by_room[room - times * length].append((begin, count))
        used = full + min(rest, 1)
        if used < n:
            open_by_room[room].append((first + used, n - used))

    def locate(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence number and offset of the pieces with these lengths and running numbers."""
        position = self.first_of_length[length] + rank
        place = self.places[np.searchsorted(self.places[:, 0], position, side="right") - 1]
        nth = position - place[:, 0]
        return place[:, 1] + nth // place[:, 2], place[:, 3] + nth % place[:, 2] * place[:, 4]


def token_pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Tokenize whole texts, add ``end_id`` and cut what exceeds ``capacity`` tokens.

    ``ranks`` is the content of a byte-level vocabulary file with one
    base64-coded token and its id per line.  A string of ``special_tokens`` that
    stands in a text gets its id there.  Every row gives at
    least one piece; null text counts as empty.  Of a longer document, the
    first piece takes what is left over and the others are full.  ``part`` and
    ``nth`` number the pieces of one length within each task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        merges = {base64.b64decode(token): int(i) for token, i in map(bytes.split, shared.value.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens=special_tokens or {})
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64).tolist()
        for batch in (s for b in batches for s in text_slices(b)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = array("I", [*encoding.encode(text or "", allowed_special="all"), end_id]).tobytes()
                n, start = len(ids) // 4, 0
                stop = (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), part, seen[length]))
                    seen[length] += 1
                    start, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _ARROW_PIECES, strict=True)],
                names=[f.split()[0] for f in _PIECES.split(", ")],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tokenize, _PIECES)


_ARROW_PIECES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0, special_tokens: dict[str, int] | None = None) -> DataFrame:
    """Assign every piece of every document to a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Pieces in a sequence follow each other without a
    gap.  Rows that repeat are packed each; null ids stay null; an empty table
    gives no rows.  Other columns of ``docs`` are not used.
    """
    spark = docs.sparkSession
    path = run_dir(spark, "packing")
    token_pieces(docs, ranks, capacity, end_id, special_tokens).write.parquet(path)
    pieces = spark.read.parquet(path)

    per_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks = per_part.select("part", "length", F.coalesce(before, F.lit(0)).alias("earlier"))
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(PackingPlan(counts, capacity))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = plan.value.locate(batch.column("length").to_numpy(), batch.column("rank").to_numpy())
            kept = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)], names=[*kept.schema.names, "sequence_id", "offset"]
            )

    ranked = pieces.join(ranks, ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("earlier") + F.col("nth")).alias("rank")
    )
    return ranked.mapInArrow(
        locate, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    )
