"""Scores of texts under a smoothed n-gram model, read as a weighted backoff automaton.

States are the word sequences of the training texts that can precede a word: of two words, of one
and, as root, of none.  An arc leads from a state over each word that followed it there, weighted
with the smoothed probability of that word.  For any other word the failure arc is taken: it costs
the state's backoff weight, reads nothing and leads to the state without the oldest word.  The root
has an arc for every word.  A text is read once from left to right, carrying the state.

The model grows with the corpus and is never held in one place.  Each chunk of documents counts
its own word sequences and learns the corpus-wide counts of just these, which make up the part
of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.exchange import (PACKED, ask, chunk_count, in_chunks, lookup, pack, runs,
                                     settle, shortened, unpack, unpack_codes, with_answers)
from ledgerline.llm.words import mix, slices, split_words

_START, _END = np.uint64(0x5354415254), np.uint64(0x454E44)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: Sightings that the next shorter state's distribution counts for, in states of one word and of two.
PRIORS = (1000.0, 100.0)
#: Bits by which sequences of several words are told apart, besides those of their code range.  With D
#: distinct sequences in R ranges a count is wrong with a chance of D / R / 2**40, about one in a million.
SEQUENCE_BITS = 40
#: Bytes of text in a chunk, at least: larger chunks share more sequences and so send fewer.
CHUNK_BYTES = 1 << 22
#: Longer texts are read in stretches of so many tokens side by side.
STRETCH = 512


@dataclass
class Tokens:
    """Words of several texts, each text closed by an end token.

    ``sequences[n]`` has the code of the n + 1 tokens that end at each token.  As many start marks as
    needed stand before a text.  Text i has the tokens from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    sequences: np.ndarray
    bounds: np.ndarray

    @classmethod
    def read(cls, texts: pa.Array | pa.ChunkedArray, parts: int, order: int = 1) -> "Tokens":
        words = split_words(texts)
        bounds = words.bounds + np.arange(len(words.bounds))
        tokens = np.full(bounds[-1], _END, np.uint64)
        tokens[np.arange(len(words.codes)) + words.text_index] = words.codes
        sequences, start = [tokens], np.array([_START])
        for _ in range(1, order):
            before = np.concatenate((start, sequences[-1][:-1]))
            before[bounds[:-1]] = start
            sequences.append(mix(before * _STEP + tokens))
            start = mix(start * _STEP + _START)
        longer = [shortened(codes, parts, SEQUENCE_BITS) for codes in sequences[1:]]
        return cls(np.array([shortened(tokens, parts), *longer]), bounds)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.bounds[:-1])


class Automaton:
    """The part of the model that some texts can reach.

    ``numbers`` has a number below ``len(counts)`` for each of ``tokens.sequences``, and ``counts`` says
    how often the training texts have it.  The number names both the state after reading the sequence
    and the arc over its last word.  The root and the states of start marks alone come behind.
    """

    def __init__(self, tokens: Tokens, numbers: np.ndarray, counts: np.ndarray, total: int,
                 distinct: int, priors: tuple[float, ...] = PRIORS) -> None:
        size, longest = len(counts), len(priors)
        self.tokens, self.words, self.longest = tokens, numbers[0], longest
        self.root, self.start = size, size + longest
        ends = counts[self.words[tokens.bounds[1] - 1]]  # as many starts as ends
        visits = np.concatenate((counts, np.full(longest + 1, ends)))
        chance = (counts + 0.5) / (total + 0.5 * (distinct + 1))
        self.shorter = np.concatenate((np.full(size + 1, size), np.arange(size, size + longest)))
        self.failure = np.zeros(size + longest + 1)
        self.target = np.where(counts > 0, np.arange(size), self.root)
        keys, arcs = [], []
        for n, prior in enumerate(priors, 1):
            state = np.concatenate(([0], numbers[n - 1][:-1]))
            state[tokens.bounds[:-1]] = size + n
            self.failure[state] = np.log10(prior / (visits[state] + prior))
            self.shorter[numbers[n]] = numbers[n - 1]
            arc, at = np.unique(numbers[n], return_index=True)
            arc, at = arc[counts[arc] > 0], at[counts[arc] > 0]
            chance[arc] = (counts[arc] + prior * chance[numbers[n - 1][at]]) / (visits[state[at]] + prior)
            keys.append(self._key(state[at], self.words[at]))
            arcs.append(arc)
        self.target[arcs[-1]] = self.shorter[arcs[-1]]
        self.weight = np.log10(chance)
        order = np.argsort(np.concatenate(keys))
        self.keys, self.arcs = np.concatenate(keys)[order], np.concatenate(arcs)[order]

    def _key(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        return states * self.root + words

    def step(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read a word from each state: the states reached and the log10 probabilities."""
        states, arcs, cost = states.copy(), words.copy(), np.zeros(len(words))
        left = np.flatnonzero(states != self.root)
        while len(left):
            at, found = lookup(self.keys, self._key(states[left], words[left]))
            arcs[left[found]] = self.arcs[at[found]]
            left = left[~found]
            cost[left] += self.failure[states[left]]
            states[left] = self.shorter[states[left]]
            left = left[states[left] != self.root]
        return self.target[arcs], cost + self.weight[arcs]

    def read(self, stretch: int = STRETCH) -> np.ndarray:
        """log10 probability of every token, reading all texts side by side from left to right.

        A state knows the last ``longest`` words at most.  So a later stretch of a long text starts at
        the root, so many words early, and is in the right state when its own words begin.
        """
        bounds = self.tokens.bounds
        pieces = -(-np.diff(bounds) // stretch)
        text = np.repeat(np.arange(len(pieces)), pieces)
        later = np.arange(len(text)) - (np.cumsum(pieces) - pieces)[text]
        own = bounds[text] + later * stretch
        first = own - np.where(later > 0, self.longest, 0)
        length = np.minimum(own + stretch, bounds[text + 1]) - first
        order = np.argsort(-length, kind="stable")
        own, first, length = own[order], first[order], length[order]
        states = np.where(later[order] > 0, self.root, self.start)
        scores = np.zeros(bounds[-1])
        for i in range(length[0]):
            reading = np.searchsorted(-length, -i)
            at = first[:reading] + i
            states, score = self.step(states[:reading], self.words[at])
            counted = at >= own[:reading]
            scores[at[counted]] = score[counted]
        return scores


def learns_from(doc_id: Column) -> Column:
    """Whether a document is one to learn from: four in five, by a checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 != 1


def vocabulary(documents: DataFrame, parts: int) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in all texts."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in slices(batch.column("text")):
                tokens = Tokens.read(batch.column("text").slice(start, end - start), parts)
                codes, counts = np.unique(tokens.sequences[0], return_counts=True)
                yield from pack(0, parts, codes, counts).to_batches()

    def distinct(key: tuple, table: pa.Table) -> pa.Table:
        seen = [unpack_codes(table.slice(i, 1), parts) for i in range(table.num_rows)]
        return pa.table({"tokens": [int(unpack(table, "first", np.int64).sum())],
                         "distinct": [len(np.unique(np.concatenate(seen)))]})

    sums = (documents.select("text").mapInArrow(words, PACKED).groupBy("part")
            .applyInArrow(distinct, "tokens bigint, distinct bigint")
            .agg(F.sum("tokens"), F.sum("distinct")).first())
    return sums[0] or 0, sums[1] or 0


def score_texts(documents: DataFrame, learn: Column, priors: tuple[float, ...] = PRIORS) -> DataFrame:
    """log10 probability of every whole text under a model of the texts where ``learn`` holds.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known`` (those seen while
    learning), ``train_tokens``, ``base_score`` (by single words alone) and ``score``.  Null texts
    count as empty and consist of the end.  Without any text to learn from every token is sure.
    """
    parts = chunk_count(documents, CHUNK_BYTES)
    learned = documents.withColumn("learned", F.coalesce(learn, F.lit(False)))
    chunked = in_chunks(learned, parts, "learned")
    total, distinct = vocabulary(learned.where("learned"), parts)

    def count(chunk: int, table: pa.Table) -> pa.Table:
        tokens = Tokens.read(table.column("text"), parts, len(priors) + 1)
        codes, numbers = np.unique(tokens.sequences, return_inverse=True)
        learned = np.repeat(table.column("learned").to_numpy(), np.diff(tokens.bounds))
        counts = np.bincount(numbers.reshape(tokens.sequences.shape)[:, learned].ravel(), minlength=len(codes))
        return pack(chunk, parts, codes, counts.astype(np.uint32))

    def add_up(codes: np.ndarray, counts: np.ndarray) -> tuple:
        at, run = runs(codes)
        return None, np.add.reduceat(counts.astype(np.int64), at)[run]

    def score(chunk: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        tokens = Tokens.read(table.column("text"), parts, len(priors) + 1)
        numbers = np.unique(tokens.sequences, return_inverse=True)[1].reshape(tokens.sequences.shape)
        counts = unpack(answers, "first", np.int64)
        seen = counts[numbers[0]]
        alone = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1)))
        way = Automaton(tokens, numbers, counts, total, distinct, priors).read()
        rows = table.num_rows
        return pa.table({
            "doc_id": table.column("doc_id"), "learned": table.column("learned"),
            "n_tokens": np.diff(tokens.bounds), "n_known": tokens.per_text((seen > 0).astype(np.int64)),
            "train_tokens": np.full(rows, total), "base_score": tokens.per_text(alone),
            "score": tokens.per_text(way)})

    totals = settle(ask(chunked, count), parts, (np.uint32,), add_up)
    return with_answers(chunked, totals, score, "doc_id bigint, learned boolean, n_tokens bigint, "
                        "n_known bigint, train_tokens bigint, base_score double, score double")


def language_model_report(documents: DataFrame) -> DataFrame:
    """Scores of all documents by a model of four in five of them; the others are held out."""
    scores = score_texts(documents, learns_from(F.col("doc_id")))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
