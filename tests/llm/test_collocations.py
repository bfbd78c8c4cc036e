"""Phrase counts and collocations against plain counting over small texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerline.llm import collocations as module
from ledgerline.llm.collocations import collocations, frequent_phrases
from ledgerline.llm.phrase_index import enumerate_phrases, stable_order

SCHEMA = "doc_id bigint, text string, lang string, words string"


def counted(rows, longest=4):
    """Occurrences of every phrase of each language, with all words under the empty phrase."""
    counts = defaultdict(Counter)
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            counts[lang or "und"][""] += len(words)
            for length in range(1, longest + 1):
                counts[lang or "und"].update(" ".join(words[i:i + length]) for i in range(len(words) - length + 1))
    return counts


def expected(rows, least, top):
    out = []
    for lang, counts in counted(rows).items():
        candidates = {p: a for p, a in counts.items() if " " in p and a >= least}
        best = []
        for phrase, a in candidates.items():
            if any(len(q) > len(phrase) and f" {phrase} " in f" {q} " and 100 * f >= 80 * a
                   for q, f in candidates.items()):
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                l, r = counts[" ".join(words[:k])], counts[" ".join(words[k:])]
                cuts.append((2000000 * a // (l + r), k, l, r))
            score, _, l, r = min(cuts)
            best.append((-score, -a, phrase.encode(), phrase, a, l, r, counts[""], score))
        out += [(lang, i, *row[3:]) for i, row in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


def made_up_rows(seed, count=120):
    random.seed(seed)
    vocabulary = ["New", "york", "City", "the", "of", "é", "É", "x\x0by", "a.b", "日本", "ﬁ", "end!", " ", "\x00"]
    rows = [(i, "".join(random.choice(vocabulary) + random.choice([" ", " ", "  ", "\t", ", ", "\n"])
                        for _ in range(random.randrange(60))), random.choice(["en", "de", None, "und"]), "clash")
            for i in range(count)]
    return rows + rows[:20] + [(None, None, "en", None), (None, "the of the of", None, None), (7, "", "fr", None)]


@pytest.mark.parametrize("seed, least, top", [(1, 5, 2000), (2, 2, 40)])
def test_collocations_equal_plain_counting(spark, monkeypatch, seed, least, top):
    monkeypatch.setattr(module, "_SHARD_BYTES", 4000)
    monkeypatch.setattr(module, "_LONG_TEXT", 150)
    rows = made_up_rows(seed)
    got = collocations(spark.createDataFrame(rows, SCHEMA), least, top=top).collect()
    assert sorted((r.lang, r["rank"], r.phrase, r.a, r.l, r.r, r.n, r.score) for r in got) == expected(rows, least, top)


def test_frequent_phrases_of_one_very_long_text(spark):
    text = "one two three four five. " * 150_000
    got = {r.phrase: r.total for r in frequent_phrases(spark.createDataFrame([(1, text, "en", "")], SCHEMA)).collect()}
    words = "one two three four five".split()
    assert got == {" ".join(words[i:i + n]): 150_000 for n in range(1, 5) for i in range(6 - n)} | {"": 750_000}


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_intervals_equal_plain_counting():
    random.seed(3)
    for _ in range(200):
        ids = np.array([random.randrange(random.randint(2, 5)) for _ in range(random.randrange(50))] + [0])
        for found in enumerate_phrases(ids, 4):
            runs = (tuple(ids[i:i + found.length]) for i in range(len(ids) - found.length + 1))
            assert Counter(run for run in runs if all(run)) == {
                tuple(ids[i:i + found.length]): count for i, count in zip(found.places, found.counts)}


def test_order_of_large_keys():
    keys = np.array([2**62, 5, 2**62, 0, 5])
    assert stable_order(keys).tolist() == [3, 1, 4, 0, 2]
