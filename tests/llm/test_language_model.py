"""Language-model scores against an automaton in plain Python."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import language_model
from tests.llm.helpers import documents

PRIORS = (3.0, 2.0)


class PlainAutomaton:
    """States are tuples of words; None stands for the end of a text, "^" for its start."""

    def __init__(self, texts, priors):
        self.priors, self.seen = priors, Counter()
        for tokens in texts:
            padded = ["^"] * len(priors) + tokens
            for i in range(len(priors), len(padded)):
                self.seen.update(tuple(padded[i - n:i + 1]) for n in range(len(priors) + 1))
        self.words = {s[0] for s in self.seen if len(s) == 1}
        self.total = sum(self.seen[w,] for w in self.words)

    def visits(self, state):
        return self.seen[(None,)] if set(state) == {"^"} else self.seen[state]

    def chance(self, state, word):
        if not state:
            return (self.seen[word,] + 0.5) / (self.total + 0.5 * (len(self.words) + 1))
        prior = self.priors[len(state) - 1]
        return (self.seen[*state, word] + prior * self.chance(state[1:], word)) / (self.visits(state) + prior)

    def read(self, tokens):
        state, score = ("^",) * len(self.priors), 0.0
        for word in tokens:
            while state and not self.seen[*state, word]:
                prior = self.priors[len(state) - 1]
                score += math.log10(prior / (self.visits(state) + prior))
                state = state[1:]
            score += math.log10(self.chance(state, word))
            state = (*state, word)[-len(self.priors):] if self.seen[word,] else ()
        return score


def plain_tokens(text):
    return [w.translate({i: i + 32 for i in range(65, 91)}) for w in (text or "").split()] + [None]


def random_texts():
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["a", "B", "é", "c.", f"w{rng.randint(0, 40)}"])
                      for _ in range(rng.randint(0, 30))) for _ in range(200)]
    return texts + [None, "", "A b", "A b", "long " * 5000, " ".join(rng.choices("abcdefgh", k=3000))]


@pytest.mark.parametrize("priors", [PRIORS, language_model.PRIORS])
def test_matches_a_plain_automaton(spark, priors):
    texts = random_texts()
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    read = [plain_tokens(t) for t in texts]
    model = PlainAutomaton([t for t, out in zip(read, held) if not out], priors)
    table = documents(spark, texts)
    got = language_model.score_texts(table, language_model.learns_from(table.doc_id), priors).collect()
    assert len(got) == len(texts)
    for r in got:
        tokens = read[r.doc_id]
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (
            not held[r.doc_id], len(tokens), sum(model.seen[w,] > 0 for w in tokens), model.total)
        assert r.base_score == pytest.approx(sum(math.log10(model.chance((), w)) for w in tokens))
        assert r.score == pytest.approx(model.read(tokens))


def small_automaton(texts):
    tokens = language_model.Tokens.read(pa.array(texts), 16, len(PRIORS) + 1)
    codes, numbers = np.unique(tokens.sequences, return_inverse=True)
    numbers = numbers.reshape(tokens.sequences.shape)
    counts = np.bincount(numbers.ravel(), minlength=len(codes))
    words = np.unique(numbers[0])
    return language_model.Automaton(tokens, numbers, counts, numbers.shape[1], len(words), PRIORS), words


def test_chances_after_every_state_sum_to_one():
    automaton, words = small_automaton(["a b a c", "b a b", "", "c c a b a"])
    unseen = 0.5 / (len(automaton.words) + 0.5 * (len(words) + 1))
    inner = {int(s) for s in automaton.keys // automaton.root} | {automaton.root}
    assert len(inner) > 8
    for state in inner:
        total = (10 ** automaton.step(np.full(len(words), state), words)[1]).sum()
        failures = 0.0
        while state != automaton.root:
            failures, state = failures + automaton.failure[state], automaton.shorter[state]
        assert total + unseen * 10 ** failures == pytest.approx(1)


def test_long_texts_score_alike_in_stretches_of_any_length():
    automaton, _ = small_automaton([t for t in random_texts() if t])
    whole = automaton.read(stretch=10**6)
    for stretch in (3, 64, 512):
        assert automaton.read(stretch) == pytest.approx(whole)


def test_missing_ids_and_empty_tables(spark):
    rows = [(None, "a b"), (None, None), (3, "a b"), (3, "a b")]
    assert language_model.language_model_report(documents(spark, rows)).count() == 4
    assert language_model.language_model_report(documents(spark, [])).count() == 0
