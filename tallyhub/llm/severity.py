"""Grade the toxicity of whole texts by cumulative-link ordinal regression.

Grades are ordered: 0 is clean, 3 the worst.  One set of term weights serves all
grades, which differ only in their thresholds on the common scale.  The result is
the expected grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhub.llm.words import ALPHANUMERIC, Words, text_runs, text_slices, word_hashes

# Toxic texts with fewer different toxic terms than the first number get grade 1, and so on.
GRADE_STEPS = (3, 6)
MAX_LABELLED = 200_000
MAX_TERMS = 20_000
# Longer texts are judged by their worst stretch of so many words; any passage of half the length is whole in one.
STRETCH = 2000
# A term's weight counts in full from this share of a text's words on.
FULL_SHARE = 0.0005


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


@dataclass
class SeverityModel:
    """``terms`` are sorted word hashes; ``thresholds[k - 1]`` parts grade k from those below."""

    terms: np.ndarray
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    thresholds: np.ndarray = field(default_factory=lambda: np.full(len(GRADE_STEPS) + 1, np.inf))

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sparse features: text number, term number and value between 0 and 1."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words.hashes)
        text = np.searchsorted(words.first, hit, side="right") - 1
        key, n = np.unique(text * len(self.terms) + at[hit], return_counts=True)
        text, term = key // len(self.terms), key % len(self.terms)
        return text, term, np.minimum(1.0, n / np.diff(words.first)[text] / FULL_SHARE)

    def fit(self, text: np.ndarray, term: np.ndarray, value: np.ndarray, grades: np.ndarray, counts: np.ndarray, steps: int = 1500) -> None:
        """Maximise the likelihood of ``grades``; row i stands for ``counts[i]`` equal texts."""
        n_grades, total = len(self.thresholds), counts.sum()
        params = np.concatenate([np.zeros(len(self.terms)), [1.0], np.zeros(n_grades - 1)])
        speed, spread = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            weights, gaps = params[: len(self.terms)], params[len(self.terms) :]
            thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))
            score = np.bincount(text, weights[term] * value, len(grades))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            reached, passed = _sigmoid(score - edges[grades]), _sigmoid(score - edges[grades + 1])
            chance = np.maximum(reached - passed, 1e-12)
            by_score = -counts * (1 - reached - passed) / total
            by_edge = np.bincount(grades, counts * reached * (1 - reached) / chance, n_grades + 1)[1:]
            by_edge -= np.bincount(grades + 1, counts * passed * (1 - passed) / chance, n_grades + 2)[1:-1]
            tail = np.cumsum(by_edge[::-1])[::-1] / total
            gradient = np.concatenate(
                [np.bincount(term, by_score[text] * value, len(self.terms)) + 1e-6 * weights, tail[:1], tail[1:] * np.exp(gaps[1:])]
            )
            speed = 0.9 * speed + 0.1 * gradient
            spread = 0.99 * spread + 0.01 * gradient**2
            params = params - 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        self.weights, gaps = params[: len(self.terms)], params[len(self.terms) :]
        self.thresholds = np.cumsum(np.concatenate([gaps[:1], np.exp(gaps[1:])]))

    def reach(self, words: Words) -> np.ndarray:
        """For each text the chances that its worst stretch has at least grade 1, 2, ..."""
        n = np.diff(words.first)
        worst = np.zeros((len(n), len(self.thresholds)))
        for lead in (0, STRETCH // 2):
            pieces = np.where(n > STRETCH, (n - 1 + lead) // STRETCH + 1, 1)
            first = np.concatenate([[0], np.cumsum(pieces)])
            within = np.maximum((np.arange(first[-1]) - np.repeat(first[:-1], pieces)) * STRETCH - lead, 0)
            stretches = Words(words.hashes, np.append(np.repeat(words.first[:-1], pieces) + within, words.first[-1]))
            text, term, value = self.features(stretches)
            score = np.bincount(text, self.weights[term] * value, first[-1])
            if len(n):
                worst = np.maximum(worst, np.maximum.reduceat(_sigmoid(score[:, None] - self.thresholds), first[:-1]))
        return worst


def _toxic_terms(labelled: DataFrame, n_toxic: int, n_clean: int) -> np.ndarray:
    """Words that are far more frequent among toxic texts, by a likelihood ratio."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            words = word_hashes(batch.column("text"), ALPHANUMERIC)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            order = np.lexsort((words.text_of, words.hashes))
            text, word = words.text_of[order], words.hashes[order]
            new = np.ones(len(word), bool)
            new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
            found, at = np.unique(word[new], return_inverse=True)
            hits = np.bincount(at, toxic[text[new]], len(found)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"word": found.astype(np.int64), "toxic": hits, "clean": np.bincount(at, minlength=len(found)) - hits})

    counts = labelled.mapInArrow(count, "word long, toxic long, clean long").groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    share = n_toxic / max(n_toxic + n_clean, 1)
    toxic, clean = F.col("toxic"), F.col("clean")
    surprise = toxic * F.ln(toxic / ((toxic + clean) * share)) + F.when(clean > 0, clean * F.ln(clean / ((toxic + clean) * (1 - share)))).otherwise(0)
    far_more = (toxic >= 3) & (toxic > 4 * (toxic + clean) * share) & (surprise > 6)
    rows = counts.where(far_more).orderBy(surprise.desc(), "word").limit(MAX_TERMS).select("word").toPandas()
    return np.sort(rows["word"].to_numpy(np.int64).astype(np.uint64))


def learn_severity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> SeverityModel:
    """Fit a model to the documents that ``labels`` (``doc_id, toxic``) covers.

    Labels only tell toxic texts from clean ones.  A toxic text's grade follows
    from how many different toxic terms it uses.  At most ``max_labelled``
    labels are used, chosen by a hash of their id.  Null labels are ignored;
    of several for one document the worst counts.  Without toxic examples the
    model finds nothing toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    if known.count() > max_labelled:
        known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic")
    sizes = {r.toxic: r.n for r in labelled.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    model = SeverityModel(_toxic_terms(labelled, sizes.get(True, 0), sizes.get(False, 0)) if sizes.get(True) else np.empty(0, np.uint64))
    if not len(model.terms):
        return model

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in text_slices(b)):
            text, term, value = model.features(word_hashes(batch.column("text"), ALPHANUMERIC))
            first = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(first), pa.array(x)) for x in (term, value)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *lists], names=["toxic", "terms", "values"])

    found = labelled.mapInArrow(describe, "toxic boolean, terms array<long>, values array<double>")
    rows = found.groupBy("toxic", "terms", "values").agg(F.count("*").alias("n")).toPandas()
    n_terms = rows["terms"].map(len).to_numpy(np.int64)
    grades = np.where(rows["toxic"], 1 + np.searchsorted(GRADE_STEPS, n_terms, side="right"), 0).astype(np.int64)
    model.fit(
        np.repeat(np.arange(len(rows)), n_terms), np.concatenate([*rows["terms"], []]).astype(np.int64),
        np.concatenate([*rows["values"], []]), grades, rows["n"].to_numpy(np.float64),
    )
    return model


def severity_of(docs: DataFrame, model: SeverityModel, text: str = "text") -> Column:
    """Column with a struct of ``severity`` (the expected grade) and ``toxic`` for the texts of ``docs``.

    A text is toxic if a grade above 0 is likelier than not for its worst stretch.  Null or empty text
    is scored as one without toxic terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<severity: double, toxic: boolean>")
    def score(texts: pa.Array) -> pa.Array:
        reach = [np.empty((0, len(shared.value.thresholds)))]
        for start, length in text_runs(texts):
            reach.append(shared.value.reach(word_hashes(texts.slice(start, length), ALPHANUMERIC)))
        chances = np.concatenate(reach)
        return pa.StructArray.from_arrays([pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] > 0.5)], ["severity", "toxic"])

    return score(F.col(text))


def grade_severity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, severity, toxic`` for every row of ``docs``, by a model learnt from ``labels``."""
    scored = docs.select(F.col("doc_id").cast("long"), severity_of(docs, learn_severity(docs, labels)).alias("found"))
    return scored.select("doc_id", "found.severity", "found.toxic")
