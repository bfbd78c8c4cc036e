"""Language identification by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one from each side.  From both states the
network labels every byte with a language, and the mean over all bytes gives the probabilities of
the document.  Texts are read in pieces, many side by side, so no text is cut short and long texts
take no more memory.  The network is trained by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.extra_columns import keeps_columns
from ledgerline.llm.words import text_bytes

UNKNOWN = "und"
HIDDEN = 8
#: Bytes of a piece, and pieces read side by side.
PIECE, SIDE_BY_SIDE = 128, 512
#: Learned from for each language at most: documents, and characters of each from a random place.
SAMPLE_TEXTS, SAMPLE_CHARACTERS = 500, 200
STEPS, BATCH, LENGTH = 400, 128, 48
#: Mean probability that the language of a document needs for the document to stay in a corpus.
LEAST_SHARE = 0.5


def _gate(x: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


@dataclass
class Layer:
    """A gated recurrent layer; ``inputs`` holds the contribution of each byte to its three gates.

    Arrays have the pieces of text along their last axis, so that each step works on long rows.
    """

    inputs: np.ndarray
    recurrent: np.ndarray

    def run(self, data: np.ndarray, present: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each of the steps (rows of ``data``); they stay 0 before the first byte."""
        size = len(self.recurrent) // 3
        states = np.zeros((len(data) + 1, size, data.shape[1]), np.float32)
        for t, row in enumerate(data):
            before = states[t]
            given, own = self.inputs.take(row, axis=1), self.recurrent @ before
            gates = given[:2 * size]
            gates += own[:2 * size]
            gates = _gate(gates)
            reset, update = gates[:size], gates[size:]
            new = reset * own[2 * size:]
            new += given[2 * size:]
            np.tanh(new, out=new)
            after = np.subtract(before, new, out=states[t + 1])
            after *= update
            after += new
            if not present[t].all():
                after *= present[t]
            if keep is not None:
                keep.append((reset, update, new, own[2 * size:]))
        return states[1:]

    def learn(self, data: np.ndarray, states: np.ndarray, kept: list, errors: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``recurrent`` from those of all states."""
        inputs, recurrent = np.zeros_like(self.inputs.T), np.zeros_like(self.recurrent)
        later = np.zeros_like(states[0])
        for t in range(len(data) - 1, -1, -1):
            reset, update, new, own = kept[t]
            before = states[t - 1] if t else np.zeros_like(later)
            error = errors[t] + later
            at_new = error * (1 - update) * (1 - new * new)
            at_update = error * (before - new) * update * (1 - update)
            at_reset = at_new * own * reset * (1 - reset)
            back = np.concatenate((at_reset, at_update, at_new * reset))
            np.add.at(inputs, data[t], np.concatenate((at_reset, at_update, at_new)).T)
            recurrent += back @ before.T
            later = error * update + self.recurrent.T @ back
        return inputs.T, recurrent


@dataclass
class LanguageModel:
    """Both layers, the output weights and the names of the languages."""

    languages: list[str]
    forward: Layer
    backward: Layer
    output: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> "LanguageModel":
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        layer = lambda: Layer(draw(3 * HIDDEN, 256), draw(3 * HIDDEN, HIDDEN))
        return cls(languages, layer(), layer(), draw(len(languages), 2 * HIDDEN + 1))

    def weights(self) -> list[np.ndarray]:
        return [self.forward.inputs, self.forward.recurrent, self.backward.inputs,
                self.backward.recurrent, self.output]

    def label(self, data: np.ndarray, present: np.ndarray, kept: tuple = (None, None)
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language probabilities of every byte (steps x languages x pieces), and both states."""
        ahead = self.forward.run(data, present, kept[0])
        back = self.backward.run(data[::-1], present[::-1], kept[1])[::-1]
        scores = self.output[:, :HIDDEN] @ ahead
        scores += self.output[:, HIDDEN:-1] @ back
        scores += self.output[:, -1:]
        np.exp(scores, out=scores)  # states lie between -1 and 1, so this can't overflow
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back

    def gradients(self, data: np.ndarray, languages: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy over all bytes, in the order of ``weights``."""
        present, kept = np.ones(data.shape, bool), ([], [])
        errors, ahead, back = self.label(data, present, kept)
        errors[:, languages, np.arange(data.shape[1])] -= 1
        errors /= np.float32(data.size)
        both = np.concatenate((ahead, back, np.ones_like(ahead[:, :1])), axis=1)
        output = (errors @ both.transpose(0, 2, 1)).sum(axis=0)
        return [*self.forward.learn(data, ahead, kept[0], self.output[:, :HIDDEN].T @ errors),
                *self.backward.learn(data[::-1], back[::-1], kept[1],
                                     (self.output[:, HIDDEN:-1].T @ errors)[::-1]), output]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Mean over the bytes of every text; 0 for texts without any."""
        data, offsets = text_bytes(texts)
        sizes = np.diff(offsets)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        starts = offsets[owner] + PIECE * (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        lengths = np.minimum(PIECE, offsets[owner + 1] - starts)
        sums = np.zeros((len(sizes), len(self.languages)))
        for first in range(0, len(owner), SIDE_BY_SIDE):
            part = slice(first, first + SIDE_BY_SIDE)
            steps = np.arange(lengths[part].max())[:, None]
            present = steps < lengths[part]
            places = np.minimum(starts[part] + steps, len(data) - 1)
            labels = self.label(data[places], present)[0]
            labels *= present[:, None]
            np.add.at(sums, owner[part], labels.sum(axis=0).T)
        return sums / np.maximum(sizes, 1)[:, None]


def train(texts: list[bytes], labels: list[str], seed: int = 0) -> LanguageModel:
    """Fit a network by Adam on random pieces of labelled texts, each language equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    model = LanguageModel.new(languages, rng)
    usable = [[np.frombuffer(t, np.uint8) for t, l in zip(texts, labels) if l == language and t]
              for language in languages]
    means = [np.zeros_like(w) for w in model.weights()]
    squares = [np.zeros_like(w) for w in model.weights()]
    if len(languages) < 2 or not all(usable):
        return model
    for step in range(1, STEPS + 1):
        which = rng.integers(0, len(languages), BATCH)
        data = np.empty((LENGTH, BATCH), np.uint8)
        for column, language in enumerate(which):
            text = usable[language][rng.integers(len(usable[language]))]
            data[:, column] = np.take(text, rng.integers(len(text)) + np.arange(LENGTH), mode="wrap")
        rate = 0.02 * (1 - step / (STEPS + 1))
        for weight, gradient, mean, square in zip(model.weights(), model.gradients(data, which), means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return model


def fit_languages(documents: DataFrame, learn: Column) -> LanguageModel | None:
    """Train on a bounded sample of the documents with a ``lang`` for which ``learn`` holds.

    Up to 500 documents of each language are chosen by a hash of the text, and 200 characters of
    each are taken from a place that the hash decides.  Without any there is no model.
    """
    order = F.xxhash64("text")
    start = F.pmod(F.shiftright(order, 8), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1)))
    known = (documents.where(learn & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", order.alias("order"),
                     F.substring("text", start.cast("int") + 1, F.lit(SAMPLE_CHARACTERS)).alias("part")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "part"))
    rows = known.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_TEXTS).collect()
    rows.sort(key=lambda r: (r["lang"], r["rank"]))
    return train([r["part"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, the probability of that language, to all documents.

    Texts that are null or hold no letter are ``und`` with a score of 0, and so are all texts if
    there is no model.  Columns of these two names are replaced.
    """
    rows = documents.drop("lang_pred", "lang_score")
    kinds = T.StructType(rows.schema.fields + [T.StructField("lang_pred", T.StringType()),
                                               T.StructField("lang_score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            letters = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            if model is not None and letters.any():
                shares = model.probabilities(texts)
                names[letters] = np.array(model.languages, object)[shares.argmax(axis=1)][letters]
                scores[letters] = np.minimum(shares.max(axis=1), 1)[letters]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                             [*batch.schema.names, "lang_pred", "lang_score"])
    return rows.mapInArrow(run, kinds)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in four, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def language_report(documents: DataFrame) -> DataFrame:
    """Language of every document by a network that learned from those not held out."""
    model = fit_languages(documents, ~held_out(F.col("doc_id")))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


@keeps_columns
def keep_identified(documents: DataFrame) -> DataFrame:
    """Drop documents in no identifiable language, and name the language of those without a ``lang``.

    These are null texts, texts without a letter and mixtures in which no language reaches
    ``LEAST_SHARE``.  Where no document has a ``lang`` to learn from, all texts with a letter stay.
    """
    model = fit_languages(documents, ~held_out(F.col("doc_id")))
    if model is None:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(documents, model)
    return (found.where(F.col("lang_score") >= LEAST_SHARE)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "lang_score"))
