"""Encode and decode whole texts with a merge-type SentencePiece vocabulary.

Encoding keeps an agenda of adjacent symbol pairs whose joined text is a piece
of the vocabulary, ordered by score and then from left to right, and joins the
best pair until none is left.  What remains outside the vocabulary becomes byte
pieces.  As every Arrow batch is encoded, each part of text that is new to the
worker is also given to the sentencepiece library, and a difference stops the job.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.segments import SegmentIds
from tallyhub.llm.words import text_slices

# The library's sign for a blank.  Pieces hold it at their start, or consist of it.
BLANK = "▁"
_PARTS = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")


class PieceEncoder:
    """Merge-type vocabulary with byte fallback, read through the sentencepiece library."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        every = range(sp.get_piece_size())
        self._byte_ids = [i for i in every if sp.is_byte(i)]
        pieces = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
        self._ids = {sp.id_to_piece(i): i for i in pieces}
        self._order = {sp.id_to_piece(i): -sp.get_score(i) for i in pieces}
        if len(self._byte_ids) != 256 or any(BLANK in p.lstrip(BLANK) for p in self._ids) or sp.normalize("a") != f"{BLANK}a":
            raise ValueError("the vocabulary must have byte pieces, words that start with a blank, and a blank before each text")

    def encode_part(self, text: str) -> list[int]:
        """Ids of a normalised text, by joining the best-scored adjacent pair again and again."""
        symbols = (self._join_few if len(text) <= 40 else self._join_many)(list(text))
        ids: list[int] = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[b] for b in symbol.encode()]
        return ids

    def _join_few(self, symbols: list[str]) -> list[str]:
        """Keep the agenda as a plain list in text order, which is faster for words."""
        order, none = self._order.get, math.inf
        agenda = [order(a + b, none) for a, b in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) != none:
            i = agenda.index(best)
            symbols[i] = joined = symbols[i] + symbols.pop(i + 1)
            del agenda[i]
            if i:
                agenda[i - 1] = order(symbols[i - 1] + joined, none)
            if i < len(agenda):
                agenda[i] = order(joined + symbols[i + 1], none)
        return symbols

    def _join_many(self, symbols: list[str]) -> list[str]:
        """Keep the agenda as a heap, so that text without blanks takes n log n steps."""
        order, n = self._order, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [
            (order[pair], i, i + 1, 2) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in order
        ]
        heapify(agenda)
        while agenda:
            _, left, right, size = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != size:
                continue
            symbols[left] += symbols[right]
            symbols[right] = ""
            after[left] = following = after[right]
            if following < n:
                before[following] = left
                if (pair := symbols[left] + symbols[following]) in order:
                    heappush(agenda, (order[pair], left, following, len(pair)))
            if (previous := before[left]) >= 0 and (pair := symbols[previous] + symbols[left]) in order:
                heappush(agenda, (order[pair], previous, left, len(pair)))
        return [symbol for symbol in symbols if symbol]

    def encode_checked(self, parts: list[str]) -> list[bytes]:
        """Packed ids of several parts, each compared with the library's."""
        own = [self.encode_part(part) for part in parts]
        library = self.library.encode([part[1:].replace(BLANK, " ") for part in parts], num_threads=1)
        for part, ids, expected in zip(parts, own, library, strict=True):
            if part != BLANK and ids != expected:  # the library cannot be given a lone blank
                raise ValueError(f"{part[:200]!r} encodes to {ids[:50]}, but the library gives {expected[:50]}")
        return [np.array(ids, "<u4").tobytes() for ids in own]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> tuple[PieceEncoder, SegmentIds]:
    """One encoder for each Python worker, with what it remembers from task to task."""
    encoder = PieceEncoder(model)
    return encoder, SegmentIds(encoder.encode_checked)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode and decode the text of every row.

    ``model`` is the content of a ``.model`` file.  Returns ``doc_id, n_tokens,
    ids, decoded``: the ids without begin or end mark, and the text that they
    decode to.  Null text counts as empty; rows that repeat give a row each.
    Other columns of ``docs`` are not used.
    """
    schema = "doc_id long, n_tokens long, ids array<int>, decoded string"
    return _per_document(docs, model, schema, lambda ids, text: (pa.array(ids, pa.list_(pa.int32())), pa.array(text, pa.string())))


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Like ``encode_pieces``, with SHA-256 digests in place of ids and text.

    ``ids_sha256`` is over the decimal ids joined by commas, ``decoded_sha256``
    over the decoded text in UTF-8.
    """

    def digests(ids: list[np.ndarray], texts: list[str]) -> tuple[pa.Array, pa.Array]:
        most = max((int(i.max()) for i in ids if len(i)), default=0)
        decimal = [str(i) for i in range(most + 1)].__getitem__
        joined = (",".join(map(decimal, i.tolist())).encode() for i in ids)
        return _sha256(joined), _sha256(t.encode() for t in texts)

    return _per_document(docs, model, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string", digests)


def _sha256(values: Iterator[bytes]) -> pa.Array:
    return pa.array([hashlib.sha256(v).hexdigest() for v in values], pa.string())


def _per_document(docs: DataFrame, model: bytes, schema: str, columns) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [field.split()[0] for field in schema.split(", ")]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids_of = _encoder(shared.value)
        for batch in (s for b in batches for s in text_slices(b)):
            texts = [encoder.library.normalize(t or "") for t in batch.column("text").to_pylist()]
            ids = [np.frombuffer(i, "<u4") for i in ids_of.encode([_PARTS.findall(t) for t in texts])]
            decoded = [encoder.library.decode(i.tolist()) if len(i) else "" for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(i) for i in ids], pa.int64()), *columns(ids, decoded)], names=names
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
