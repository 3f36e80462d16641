"""Tokenize long texts through a bounded memory of their blank-separated parts.

A vocabulary whose pieces hold a blank only at their start never merges over it, so
a text's ids are the ids of its parts in order.  Parts repeat a lot, so each
Python worker keeps the ids of those it has met, up to a fixed number.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

MAX_KEPT_CHARS = 48


class SegmentIds:
    """Ids of text parts as little-endian unsigned 32-bit bytes.

    ``encode_many`` maps a list of distinct parts to one ``bytes`` each.  Parts
    longer than ``MAX_KEPT_CHARS`` are encoded each time and never kept, so the
    memory is bounded by ``max_kept`` short entries.
    """

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], max_kept: int = 500_000):
        self._encode_many = encode_many
        self._max_kept = max_kept
        self._kept: dict[str, bytes] = {}

    def encode(self, texts_parts: Sequence[list[str]]) -> list[bytes]:
        """The ids of each text, given as its list of parts."""
        kept = self._kept
        new = list(set().union(*texts_parts).difference(kept)) if texts_parts else []
        if len(kept) + len(new) > self._max_kept:
            kept.clear()
            new = list(set().union(*texts_parts))
        kept.update(zip(new, self._encode_many(new), strict=True))
        ids = [b"".join(map(kept.__getitem__, parts)) for parts in texts_parts]
        for part in new:
            if len(part) > MAX_KEPT_CHARS:
                del kept[part]
        return ids
