"""Maximal segments against their definition, and held-out accuracy on invented texts."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import toxicity
from tests.llm.helpers import documents


def by_definition(scores):
    """Take the best segment, then search what is left on either side of it."""
    best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores))
                for j in range(i + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    _, _, i, j = best
    return by_definition(scores[:i]) + [(i, j)] + [(a + j, b + j) for a, b in by_definition(scores[j:])]


@pytest.mark.parametrize("seed", range(200))
def test_finds_all_maximal_segments(seed):
    rng = random.Random(seed)
    scores = [rng.uniform(-1, 1) for _ in range(rng.randint(0, 25))]
    found = toxicity.maximal_segments(scores)
    assert [(s, e) for s, e, _ in found] == by_definition(scores)
    assert all(v == pytest.approx(sum(scores[s:e])) for s, e, v in found)


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(6)
    texts, labels = [], []
    for i in range(600):  # "vile", "foul" and "rotten" are the insults of this invented corpus
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(rng.randint(5, 200))]
        toxic = i % 6 == 0
        if toxic:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(["Vile,", "foul", "rotten!"], k=4)
        texts.append(" ".join(words))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (3, None), (5000, 1)]
    table = documents(spark, texts + [None, "", "vile", "vile " * 9000])
    rows = toxicity.toxicity_report(table, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    assert len(rows) == 604 and all(0 <= r.score <= 1 for r in rows)
    held = [(r.predicted, int(r.doc_id % 6 == 0)) for r in rows if r.held_out and r.doc_id < 600]
    assert sum(p == t for p, t in held) >= 0.97 * len(held)
    score = {r.doc_id: r.score for r in rows}
    assert score[600] == score[601] < 0.5 < score[603]


def test_without_labels_or_documents(spark):
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_report(documents(spark, ["a b", None]), labels).collect()
    assert len(rows) == 2 and len({r.score for r in rows}) == 1
    assert toxicity.toxicity_report(documents(spark, []), labels).count() == 0


def test_passages_are_located(spark):
    words = toxicity.split_words(toxicity.pa.array(["vile foul"]), separators=toxicity.PUNCTUATION)
    order = words.codes.argsort()
    model = toxicity.ToxicityModel(words.codes[order], toxicity.np.array([3.0, 3.0]))
    row = toxicity.score_toxicity(documents(spark, ["a b vile c foul d e f g h i j k l m n Foul"]), model).first()
    assert [(p.start, p.end) for p in row.passages] == [(2, 5), (16, 17)]
