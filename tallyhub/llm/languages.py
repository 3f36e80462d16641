"""Tell the language of whole texts by letter trigrams held in a bit-sliced Bloom filter.

Each slot of the filter holds one bit for each language, so one look-up of a
trigram returns all languages that contain it.  A text's trigrams are counted
for each language, less the hits expected by chance, and the highest count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhub.llm.words import mix, text_runs, text_slices
from tallyhub.session import run_dir

UNDETERMINED = "und"

# A language holds a trigram that makes up this share of its trigrams, and at
# least this part of the share it has where it is most common.  The first bounds
# the filter: no language can hold more than 1 / LEAST_SHARE trigrams.
LEAST_SHARE = 2e-6
LEAST_PART = 0.4
HASHES = 3
PART = 1 << 19
SLOTS_PER_TRIGRAM = 12

# A text is in none of the learnt languages if its score lies this many standard
# deviations below the middle one of the language's own texts.
FAR_BELOW = 8
LEAST_DEVIATION = 0.02


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letter trigrams of each text as integers, and where each text's begin.

    Words are framed by one boundary sign, and no trigram reaches over it.
    """
    lowered = [(t or "").lower() for t in texts]
    points = np.frombuffer("\0".join([*lowered, ""]).encode("utf-32-le"), "<u4").astype(np.int64)
    points[~_letters()[points]] = 0
    ends = np.cumsum([len(t) + 1 for t in lowered])
    padded = np.concatenate([[0], points, [0]])
    grams = (padded[:-2] << 42) | (padded[1:-1] << 21) | padded[2:]
    used = np.flatnonzero(padded[1:-1])
    return grams[used], np.concatenate([[0], np.searchsorted(used, ends)])


def _parts(text: str) -> Iterator[str]:
    """A long text in parts that end at blanks, where no trigram reaches over."""
    start = 0
    while start < len(text):
        end = text.find(" ", start + PART)
        end = len(text) if end < 0 else end
        yield text[start:end]
        start = end


def _slots(grams: np.ndarray, n_slots: int) -> np.ndarray:
    """``HASHES`` slots for each trigram."""
    first = mix(grams.astype(np.uint64))
    step = mix(first) | np.uint64(1)
    return np.stack([(first + np.uint64(k) * step) % np.uint64(n_slots) for k in range(HASHES)]).astype(np.int64)


@dataclass
class LanguageFilter:
    """``masks[slot]`` has bit ``i % 8`` of byte ``i // 8`` set if language i has a trigram there."""

    languages: list[str]
    masks: np.ndarray
    by_chance: np.ndarray

    @classmethod
    def build(cls, members: dict[str, np.ndarray]) -> LanguageFilter:
        """Fill the filter with the trigrams of each language."""
        languages = sorted(members)
        n_slots = SLOTS_PER_TRIGRAM * max(1, *(len(g) for g in members.values())) if members else 1
        masks = np.zeros((n_slots, max(1, -(-len(languages) // 8))), np.uint8)
        for i, language in enumerate(languages):
            masks[_slots(members[language], n_slots).reshape(-1), i // 8] |= np.uint8(1 << i % 8)
        filled = np.unpackbits(masks, axis=1, bitorder="little")[:, : len(languages)].mean(axis=0)
        return cls(languages, masks, filled**HASHES)

    def _hits(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """How many of each text's trigrams every language has, and how many there are."""
        grams, first = trigrams(texts)
        if not len(grams):
            return np.zeros((len(texts), len(self.languages)), np.int64), np.diff(first)
        masks = np.bitwise_and.reduce([self.masks[at] for at in _slots(grams, len(self.masks))])
        bits = np.unpackbits(masks, axis=1, bitorder="little")[:, : len(self.languages)]
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        return np.stack([np.bincount(text[of_language > 0], minlength=len(texts)) for of_language in bits.T], axis=1), np.diff(first)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and number of trigrams of each text; the score is the share that the language has."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.diff(trigrams(texts)[1])
        if len(texts) == 1 and len(texts[0] or "") > PART:
            hits, n = (sum(x) for x in zip(*(self._hits([part]) for part in _parts(texts[0])), strict=True))
        else:
            hits, n = self._hits(texts)
        share = np.clip((hits / np.maximum(n, 1)[:, None] - self.by_chance) / (1 - self.by_chance), 0, 1)
        best = share.argmax(axis=1)
        named = [self.languages[b] if k else UNDETERMINED for b, k in zip(best.tolist(), n.tolist(), strict=True)]
        return named, np.where(n > 0, share[np.arange(len(best)), best], 0.0), n


def learn_languages(docs: DataFrame) -> LanguageFilter:
    """Learn a filter from all rows whose ``text`` and ``lang`` are not null."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            names = np.array(batch.column("lang").to_pylist(), object)
            texts = np.array(batch.column("text").to_pylist(), object)
            for name in sorted(set(names)):
                found, n = np.unique(trigrams(texts[names == name].tolist())[0], return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "gram": found, "n": n})

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total"))
    highest = F.max("share").over(Window.partitionBy("gram"))
    members = shares.withColumn("highest", highest).where((F.col("share") >= LEAST_SHARE) & (F.col("share") >= LEAST_PART * F.col("highest")))
    table = members.select("lang", "gram").toPandas()
    return LanguageFilter.build({str(k): g.to_numpy(np.int64) for k, g in table.groupby("lang")["gram"]})


def language_of(docs: DataFrame, model: LanguageFilter, text: str = "text") -> Column:
    """Column with a struct of ``lang_pred``, ``score`` and ``n_trigrams`` for the texts of ``docs``.

    Null text, and text without a letter, gives ``und`` and 0.  Of languages
    with equal counts the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, n_trigrams: long>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores, sizes = [], [np.empty(0)], [np.empty(0, np.int64)]
        for start, length in text_runs(texts):
            name, score, size = shared.value.predict(texts.slice(start, length).to_pylist())
            names += name
            scores.append(score)
            sizes.append(size)
        columns = [pa.array(names, pa.string()), pa.array(np.concatenate(scores)), pa.array(np.concatenate(sizes))]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "n_trigrams"])

    return predict(F.col(text))


def in_known_languages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language that the rows' ``lang`` names.

    The language is learnt from all rows.  A text goes if it has no letter, or
    if its score lies far below those of the language's own texts.  Short texts
    may lie further below, as chance has more part in their scores.
    """
    path = run_dir(docs.sparkSession, "languages")
    docs.withColumn("_found", language_of(docs, learn_languages(docs))).write.parquet(path)
    scored = docs.sparkSession.read.parquet(path)
    quartiles = F.percentile_approx("_found.score", [0.25, 0.5], 10_000).alias("_usual")
    usual = scored.where("lang = _found.lang_pred").groupBy(F.col("lang").alias("_lang")).agg(quartiles)
    middle = F.col("_usual")[1]
    # A quartile of a normal distribution lies 0.674 deviations from its middle.
    deviation = F.greatest((middle - F.col("_usual")[0]) / 0.674, F.lit(LEAST_DEVIATION))
    share = F.least(middle, F.lit(0.95))
    # A letter is part of three trigrams, so these miss in threes.
    by_chance = 3 * share * (1 - share) / F.col("_found.n_trigrams")
    floor = middle - FAR_BELOW * F.sqrt(deviation * deviation + by_chance)
    told = scored.where(F.col("_found.lang_pred") != UNDETERMINED).join(F.broadcast(usual), F.col("_found.lang_pred") == F.col("_lang"), "left")
    return told.where(F.coalesce(F.col("_found.score") >= floor, F.lit(True))).select(docs.columns)


def held_out(parts: int, doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in ``parts``, by its id; always without an id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0, F.lit(True))


def predict_languages(docs: DataFrame) -> DataFrame:
    """Predict each document's language from four fifths of the documents.

    Returns ``doc_id, held_out, lang_pred, score``, one row for each row of
    ``docs``.  Documents with ``held_out`` take no part in learning.  An empty
    table gives no rows; with no language to learn all texts are ``und``.
    """
    model = learn_languages(docs.where(~held_out(5)))
    scored = docs.select(F.col("doc_id").cast("long"), held_out(5).alias("held_out"), language_of(docs, model).alias("language"))
    return scored.select("doc_id", "held_out", "language.lang_pred", "language.score")
