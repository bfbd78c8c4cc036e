"""Near-duplicate components against all pairs of small corpora."""

import random

import pytest

import corpus_pipeline
from ledgerline.llm import near_duplicates
from ledgerline.llm.components import connected_components
from tests.llm.helpers import documents


def shingles(text):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (len(s), root(i), root(i) == i) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [1500, 20])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(3)
    say = lambda n: [f"w{rng.randint(0, 300)}" for _ in range(n)]
    texts = []
    for size, edits in ((90, 3), (40, 6), (5, 1), (2, 1), (1, 0)):
        base = say(150)
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, edits)):
                copy[rng.randrange(150)] = "new"
            texts.append(" ".join(copy))
    texts += [None, "", " ", "one two", "One two", "two one", texts[0].upper(), "x " * 500]
    texts += [" ".join(say(rng.randint(1, 50))) for _ in range(60)]
    rng.shuffle(texts)
    got = near_duplicates.near_duplicate_components(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {r[0]: tuple(r[1:]) for r in got} == expected(texts)


def test_dropping_keeps_columns_and_odd_rows(spark):
    rows = [(4, "a b c d e f"), (4, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"),
            (None, None), (7, None), (8, "")]
    table = documents(spark, rows)
    kept = near_duplicates.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
        (False, 2), (False, 7), (False, 8), (True, 0), (True, 0)]
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).count() == 0


def test_rows_with_equal_ids_go_by_their_own_text(spark):
    rows = [(1, "a b c d e f"), (5, "A b c d e f"), (5, "found nowhere else"), (5, "found nowhere else"),
            (5, None), (5, ""), (3, "g h i j k l"), (3, "G h i j k l"), (9, "g H i j k l"), (3, "m n o p q r")]
    kept = near_duplicates.drop_near_duplicates(documents(spark, rows)).collect()
    found = sorted((r.doc_id, str(r.text).lower()) for r in kept)
    assert found == [(1, "a b c d e f"), (3, "g h i j k l"), (3, "m n o p q r"),
                     (5, ""), (5, "found nowhere else"), (5, "none")]


def test_corpus_keeps_one_of_a_pair_alike_in_80_percent(spark):
    # Of 180 shingles 15 to 20 differ.  The numbers with 20 give pairs at exactly 0.80 whose
    # signatures have less in common than most: under 40 values, or none of the first 14 bands.
    texts = []
    for number, edits in [(620, 20), (1106, 20), (1256, 20), (1996, 20), (1, 19), (2, 17), (3, 15)]:
        words = [f"p{number}w{i}" for i in range(184)]
        texts += [" ".join(words), " ".join(words[:184 - edits] + [f"q{i}" for i in range(edits)])]
    table = documents(spark, texts)
    kept = corpus_pipeline.drop_near_duplicates(spark, table, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(0, len(texts), 2))
    assert near_duplicates.near_duplicate_components(table).where("kept").count() == len(texts)


def test_components_of_a_long_chain(spark):
    nodes = list(range(300))
    random.Random(1).shuffle(nodes)
    edges = list(zip(nodes[:200], nodes[1:200])) + [(nodes[250], nodes[251]), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert {r.component for r in got} == {min(nodes[:200]), min(nodes[250:252])}
    assert len(got) == 199 + 1
