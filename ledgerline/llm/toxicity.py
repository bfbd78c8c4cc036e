"""Toxic passages as maximum-scoring segments of word log-odds.

Words get the log-odds of standing in toxic rather than other texts, smoothed by a Dirichlet prior
that follows their overall frequency.  Words without a significant difference cost a little, so
scores add up only where toxic words stand close together.  One pass over a text finds all
segments that can't be extended or trimmed for a better score.

How high a segment scores by chance follows an extreme-value distribution, which turns scores of
texts of any length into comparable surprise.  A logistic curve maps that to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.exchange import lookup
from ledgerline.llm.words import PUNCTUATION, Words, slices, split_words

#: At most this many labelled documents are learned from, chosen by a hash of their ids.
SAMPLE = 20_000
PRIOR_WORDS = 1000.0
SIGNIFICANT = 4.0
COST = 0.5
#: Factor of the text length in the number of segments expected by chance.
SCALE = 0.1


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal segments (start, end, score) with a positive score, in linear time.

    A segment is maximal if no part of it scores as much and it lies in no larger such segment.
    """
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, lower
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, end = i, i + 1
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                break
            start, before = found[at][0], found[at][2]
            del found[at:]
            at -= 1
        found.append((start, end, before, total, at))
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word weights with the constants of chance scores and of the logistic curve."""

    codes: np.ndarray
    weights: np.ndarray
    rate: float = 1.0
    slope: float = 1.0
    offset: float = 0.0

    def passages(self, words: Words) -> list[list[tuple[int, int, float]]]:
        """Segments of every text as (first word, end, score); only words with a weight are visited.

        All words between two such words are one step, as their costs are alike.
        """
        at, known = lookup(self.codes, words.codes)
        places = np.flatnonzero(known)
        cuts = np.searchsorted(places, words.bounds)
        result = []
        for text, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            if a == b:
                result.append([])
                continue
            own = places[a:b]
            steps = np.zeros(2 * len(own))
            steps[::2] = self.weights[at[own]]
            steps[1:-1:2] = -COST * (np.diff(own) - 1)
            own = (own - words.bounds[text]).tolist()
            result.append([(own[s // 2], own[(e - 1) // 2] + 1, score)
                           for s, e, score in maximal_segments(steps.tolist())])
        return result

    def surprise(self, words: Words) -> np.ndarray:
        """Sum over all segments of how far their score exceeds the best expected by chance."""
        result = np.zeros(len(words.bounds) - 1)
        for i, (found, size) in enumerate(zip(self.passages(words), np.diff(words.bounds).tolist())):
            for _, _, score in found:
                result[i] += max(0.0, self.rate * score - np.log(max(SCALE * size, 1)))
        return result

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * np.log1p(surprise) + self.offset, -30, 30)))


def _log_odds(codes: np.ndarray, toxic: np.ndarray, other: np.ndarray, texts: np.ndarray
              ) -> tuple[ToxicityModel, np.ndarray]:
    """Weights of the significant words, and the share of each among words in general.

    ``toxic`` and ``other`` say in how many texts of either kind a word stands, ``texts`` how many
    there are of each.  Significance is the likelihood ratio against equal shares in both.
    """
    both = toxic + other
    prior = PRIOR_WORDS * both / max(both.sum(), 1)
    odds = lambda own: np.log((own + prior) / (own.sum() + PRIOR_WORDS - own - prior))
    difference = odds(toxic) - odds(other)
    expected = np.outer(texts / max(texts.sum(), 1), both)
    seen = np.stack((toxic, other))
    gain = np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)
    chosen = 2 * gain.sum(axis=0) > SIGNIFICANT**2
    order = np.argsort(codes[chosen])
    share = other[chosen][order] / max(other.sum(), 1)
    return ToxicityModel(codes[chosen][order], difference[chosen][order] - COST), share


def _chance_rate(weights: np.ndarray, share: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over words of other texts, by bisection."""
    mean = lambda r: float(share @ np.exp(r * weights)) + (1 - share.sum()) * np.exp(-r * COST)
    low, high = 1e-3, 1.0
    while mean(high) < 1 and high < 16:
        low, high = high, 2 * high
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a weak pull towards 0."""
    design = np.column_stack((values, np.ones(len(values))))
    weights = np.zeros(2)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        pull = np.diag([1.0, 1e-3])
        slope = design.T @ (labels - chance) - pull @ weights
        weights += np.linalg.solve((design.T * (chance * (1 - chance))) @ design + pull, slope)
    return max(float(weights[0]), 0.0), float(weights[1])


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents for whose ``doc_id`` ``learn`` holds.

    The texts that each word stands in are counted on the cluster.  The driver receives the words
    of the sample and one number for each sampled document.  Without labels every text gets the
    same score.
    """
    known = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn)
             .groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("_id"), "_id").limit(sample))
    texts = documents.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                words = split_words(part.column("text"), separators=PUNCTUATION)
                toxic = part.column("toxic").to_numpy() > 0
                order = np.lexsort((words.text_index, words.codes))
                codes, texts = words.codes[order], words.text_index[order]
                once = np.ones(len(codes), bool)
                once[1:] = (codes[1:] != codes[:-1]) | (texts[1:] != texts[:-1])
                codes, where = np.unique(codes[once], return_inverse=True)
                toxic = toxic[texts[once]]
                counts = [np.bincount(where[m], minlength=len(codes)) for m in (toxic, ~toxic)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), *map(pa.array, counts)], ["code", "toxic", "other"])

    counted = (texts.mapInArrow(count, "code bigint, toxic bigint, other bigint").groupBy("code")
               .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))
    table = counted.toArrow()
    codes, toxic, other = (table.column(c).to_numpy() for c in ("code", "toxic", "other"))
    kinds = dict(known.groupBy(F.col("toxic") > 0).count().collect())
    model, share = _log_odds(codes.view(np.uint64), toxic.astype(float), other.astype(float),
                             np.array([kinds.get(True, 0), kinds.get(False, 0)], float))
    model.rate = _chance_rate(model.weights, share)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = split_words(batch.column("text"), separators=PUNCTUATION)
            yield pa.RecordBatch.from_arrays([pa.array(model.surprise(words)), batch.column("toxic")],
                                             ["surprise", "toxic"])

    measured = texts.mapInArrow(measure, "surprise double, toxic int").toArrow()
    if measured.num_rows:
        model.slope, model.offset = _logistic(np.log1p(measured.column("surprise").to_numpy()),
                                              (measured.column("toxic").to_numpy() > 0).astype(float))
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``passages`` (start and end in words, and score) of every text.

    Null and empty texts have no passages and the score of texts without any.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in batches:
            for start, end in slices(batch.column("text")):
                part = batch.slice(start, end - start)
                words = split_words(part.column("text"), separators=PUNCTUATION)
                passages = [[{"start": s, "end": e, "score": v} for s, e, v in found]
                            for found in model.passages(words)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(model.probability(model.surprise(words))),
                     pa.array(passages, kind)], ["doc_id", "score", "passages"])
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, score double, passages array<struct<start int, end int, score double>>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document by a model of the labelled ones that aren't held out."""
    model = fit_toxicity(documents, labels, ~held_out(F.col("doc_id")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
