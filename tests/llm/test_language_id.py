"""The network's gradients against differences, and held-out accuracy on invented languages."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import language_id
from tests.llm.helpers import DOCUMENTS, documents


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = language_id.LanguageModel.new(["a", "b", "c"], rng)
    for layer in (model.forward, model.backward):
        layer.inputs, layer.recurrent = layer.inputs.astype(float), layer.recurrent.astype(float)
    model.output = model.output.astype(float)
    data, languages = rng.integers(0, 5, (7, 4)).astype(np.uint8), rng.integers(0, 3, 4)

    def loss():
        labels = model.label(data, np.ones(data.shape, bool))[0]
        return -np.log(labels[:, languages, np.arange(4)]).mean()

    for weight, gradient in zip(model.weights(), model.gradients(data, languages)):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 0.01
        above = loss()
        weight[at] -= 0.02
        assert gradient[at] == pytest.approx((above - loss()) / 0.02, rel=1e-2)
        weight[at] += 0.01


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    parts = {"xa": ["ko", "ra", "mi", "é"], "xb": ["sch", "ung", "tz", "e"], "xc": ["lly", "ow", "th", "e"]}
    say = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(n))
    rows = []
    for i in range(300):
        lang = rng.choice(list(parts))
        rows.append((i, say(lang, rng.randint(3, 60)), lang, "web", 0))
    odd = [(300, None, "xa", "", 0), (301, "", "xb", "", 0), (302, "12 !?", "xc", "", 0),
           (303, say("xb", 9000), None, None, None), (None, say("xc", 20), None, None, None)]
    table = spark.createDataFrame(rows + odd, DOCUMENTS)
    got = {r.doc_id: r for r in language_id.language_report(table).collect()}
    assert len(got) == 305
    held = [got[i].lang_pred == lang for i, _, lang, _, _ in rows if got[i].held_out]
    assert len(held) > 40 and np.mean(held) > 0.97
    assert [got[i].lang_pred for i in (300, 301, 302, 303)] == ["und", "und", "und", "xb"]
    assert all(0 <= r.score <= 1 for r in got.values())
    kept = language_id.keep_identified(table)
    assert kept.columns == table.columns and kept.count() == 302


def test_mixtures_go_and_missing_languages_are_filled_in(spark):
    """Invented languages of one syllable set each; the mixture has a third of all three."""
    rng = random.Random(2)
    parts = {"xa": ["ko", "ra", "mi"], "xb": ["sch", "ung", "tz"], "xc": ["lly", "ow", "th"]}
    say = lambda lang: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(60))
    rows = [(i, say(lang), lang, "web", 0) for i, lang in enumerate(list(parts) * 60)]
    rows += [(900, say("xb"), None, "web", 0), (901, " ".join(say(lang)[:300] for lang in parts), None, "web", 0)]
    kept = {r.doc_id: r.lang for r in language_id.keep_identified(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert kept == {i: lang for i, _, lang, _, _ in rows[:180]} | {900: "xb"}


def test_nothing_to_learn_from(spark):
    assert language_id.language_report(documents(spark, [])).count() == 0
    row = documents(spark, ["text"]).selectExpr("doc_id", "text", "cast(null as string) as lang")
    assert language_id.language_report(row).first().lang_pred == "und"


@pytest.mark.parametrize("lang", [None, "und"])
def test_texts_with_letters_stay_without_known_languages(spark, lang):
    table = documents(spark, ["some text", None, "", "12 !?", "é"]).withColumn("lang", F.lit(lang).cast("string"))
    kept = language_id.keep_identified(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 4]
