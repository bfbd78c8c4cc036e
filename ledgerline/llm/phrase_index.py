"""Word sequences of a text shard, enumerated from an FM-index over word ids.

The shard's words form one sequence of small ids, with a 0 behind every piece of text that no phrase
may cross.  Its places are sorted by the words that start there, as deep as phrases are long; the
word before each place, in that order, is the Burrows-Wheeler transform.  All places that start with
the same phrase are an interval of that order.  One backward step extends every interval by every
word to its left at once.  Where it lands lies inside the interval of the phrase without its last
word, so the same step also splits intervals by the word to their right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class Phrases:
    """Distinct phrases of one length: a place where each starts, and how often each occurs."""

    length: int
    places: np.ndarray
    counts: np.ndarray


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Places of non-negative keys by value, equal ones by place."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits < 64:
        return np.sort(keys << bits | np.arange(len(keys))) & ((1 << bits) - 1)
    return np.argsort(keys, kind="stable")


def _new(*keys: np.ndarray) -> np.ndarray:
    """Where any of the keys differs from the one before it."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def suffix_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``ids`` by the ``depth`` ids or more that start there, the sequence being a ring."""
    rank, span = ids, 1
    while True:
        keys = rank * (int(rank.max(initial=0)) + 1) + np.roll(rank, -span)
        order, span = stable_order(keys), span * 2
        if span >= depth:
            return order
        rank = np.empty_like(ids)
        rank[order] = np.cumsum(_new(keys[order])) - 1


def enumerate_phrases(ids: np.ndarray, longest: int) -> Iterator[Phrases]:
    """Every distinct run of 1 to ``longest`` ids without a 0, shortest first.

    ``ids`` are 64-bit integers and end with 0.
    """
    order = suffix_order(ids, longest)
    before = ids[order - 1]
    step = stable_order(before)
    added = before[step]
    interval, whole = np.zeros(len(ids), np.int64), np.ones(len(ids), bool)
    for length in range(1, longest + 1):
        new = _new(added, interval[step])
        whole = whole[step] & (added != 0)
        interval = np.cumsum(new) - 1
        starts = np.flatnonzero(new)
        kept = whole[starts]
        yield Phrases(length, order[starts[kept]], np.diff(starts, append=len(ids))[kept])
