"""Removal of repeated passages across a corpus, found through fixed-block anchors.

Every document is cut into blocks of 10 words that do not overlap, which are the anchors.  Any
passage of 20 words contains a whole block of the document it first stands in.  All runs of 10
words are looked up among the blocks; only around such hits can a passage be a repeat.  There,
whole passages of 20 words are compared, and overlapping repeated ones grow into maximal spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.exchange import (PACKED, ask, chunk_count, in_chunks, lookup, pack, runs, settle,
                                     shortened, unpack_codes, with_answers)
from ledgerline.llm.words import Words, sequence_codes, split_words, text_bytes

PASSAGE = 20
BLOCK = PASSAGE // 2


def _ordered(table: pa.Table) -> pa.Table:
    """Documents in the order in which passages count as earlier."""
    return table.sort_by([("place", "ascending"), ("text", "ascending")])


def _blocks(table: pa.Table, parts: int) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, distinct codes of all runs of a block's length, and each run's code and start."""
    words = split_words(table.column("text"), lower=False)
    codes, starts = sequence_codes(words, BLOCK)
    distinct, inverse = np.unique(shortened(codes, parts), return_inverse=True)
    return words, distinct, inverse, starts


def _near_anchor(words: Words, hit: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and first words of the passages that hold a run found among the anchors."""
    codes, first = sequence_codes(words, PASSAGE)
    marks = np.zeros(len(words.codes) + 1, np.int64)
    marks[starts[hit] + 1] = 1
    marks = np.cumsum(marks)
    near = marks[first + PASSAGE - BLOCK + 1] > marks[first]
    return codes[near], first[near]


def repeated_words(documents: DataFrame,
                   finish: Callable[[pa.Table, Words, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Run ``finish(documents, words, repeated)`` over all documents, a chunk at a time.

    ``repeated`` marks every word that lies in a passage of 20 words which also starts earlier: in
    a document with a smaller ``doc_id``, or further left in the same one.  Rows with equal ids count
    as one document after another, ordered by text; rows without an id come last.  Null texts have
    no words.
    """
    parts = chunk_count(documents)
    chunked = in_chunks(documents, parts)

    def runs_and_anchors(chunk: int, table: pa.Table) -> pa.Table:
        words, distinct, inverse, starts = _blocks(table, parts)
        inside = starts - words.bounds[words.text_index[starts]] if len(starts) else starts
        seen = np.minimum(np.bincount(inverse, minlength=len(distinct)), 2).astype(np.uint8)
        seen[inverse[inside % BLOCK == 0]] |= 4
        return pack(chunk, parts, distinct, seen)

    def on_anchor(codes: np.ndarray, seen: np.ndarray) -> tuple:
        at, run = runs(codes)
        often = np.add.reduceat((seen & 3).astype(np.int64), at) > 1
        anchored = np.bitwise_or.reduceat(seen, at) >= 4
        return ((often & anchored)[run],)

    def passages(chunk: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _ordered(table)
        words, distinct, inverse, starts = _blocks(table, parts)
        hit = lookup(unpack_codes(answers, parts), distinct)[1][inverse]
        codes, first = _near_anchor(words, hit, starts)
        distinct, at = np.unique(shortened(codes, parts), return_index=True)
        return pack(chunk, parts, distinct, *_position(table, words, first[at]))

    def first_place(codes: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple:
        at, run = runs(codes)
        first = np.lexsort((start, doc, codes))[at][run]
        return ((doc != doc[first]) | (start != start[first]),)

    def mark(chunk: int, table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _ordered(table)
        words = split_words(table.column("text"), lower=False)
        codes, first = sequence_codes(words, PASSAGE)
        codes = shortened(codes, parts)
        earlier = lookup(unpack_codes(answers, parts), codes)[1]
        again = np.ones(len(codes), bool)
        again[np.unique(codes, return_index=True)[1]] = False
        later = first[earlier | again]
        change = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(change, later, 1)
        np.add.at(change, later + PASSAGE, -1)
        return finish(table, words, np.cumsum(change[:-1]) > 0)

    anchors = settle(ask(chunked, runs_and_anchors), parts, (np.uint8,), on_anchor)
    candidates = with_answers(chunked, anchors, passages, PACKED)
    firsts = settle(candidates, parts, (np.int64, np.int64), first_place)
    return with_answers(chunked, firsts, mark, schema)


def _position(table: pa.Table, words: Words, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words stand in the order of the whole corpus: the document's place, then the offset.

    Rows of one place lie in the same chunk, and the offset counts on over them.
    """
    places = table.column("place").to_numpy()
    earliest = words.bounds[np.searchsorted(places, places)]
    document = words.text_index[first]
    return places[document], first - earliest[document]


def _remains(words: Words, offsets: np.ndarray, repeated: np.ndarray) -> list[bytes]:
    """The words of every text that aren't marked, joined by single spaces."""
    remains = []
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        own = words.data[start:end].tobytes().split()
        marked = repeated[words.bounds[i]:words.bounds[i + 1]]
        remains.append(b" ".join(compress(own, (~marked).tolist()) if marked.any() else own))
    return remains


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of all documents without their repeated passages.

    Remaining words are joined by single spaces; a text that repeats as a whole becomes empty.
    """
    def finish(table: pa.Table, words: Words, repeated: np.ndarray) -> pa.Table:
        texts = _remains(words, text_bytes(table.column("text"))[1], repeated)
        return pa.table({"doc_id": table.column("doc_id"), "text": [t.decode() for t in texts]})
    return repeated_words(documents, finish, "doc_id bigint, text string")


def repeat_report(documents: DataFrame) -> DataFrame:
    """Words, removed words and a digest of what remains, for every document."""
    def finish(table: pa.Table, words: Words, repeated: np.ndarray) -> pa.Table:
        texts = _remains(words, text_bytes(table.column("text"))[1], repeated)
        removed = np.concatenate(([0], np.cumsum(repeated)))
        return pa.table({"doc_id": table.column("doc_id"), "n_words": np.diff(words.bounds),
                         "n_removed": np.diff(removed[words.bounds]),
                         "kept_sha256": [hashlib.sha256(t).hexdigest() for t in texts]})
    return repeated_words(documents, finish,
                          "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string")
