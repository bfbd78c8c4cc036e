"""Ids by distinct words equal those of the library for whole texts, and decode to the same text."""

import hashlib
import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.llm.piece_encoding import PieceEncoder, encode_texts, encoding_report
from tests.llm.helpers import documents

# Made up: markers, runs of spaces, control characters, rare scripts and a long word.
TEXTS = ["The cat  sat.", "", None, " ", "   ", " lead", "trail ", "a▁b ▁", "tab\tand\nline\r\n  in", "\x00nul \x01",
         "日本語 テキスト 🙂🙂", "ﬁne é é", "x" * 5000 + " end", "The cat  sat.", "<s> </s> <unk> <0x41>"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model, most_words=50)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_equals_the_library(spark, model, library):
    rows = encoding_report(documents(spark, TEXTS), model).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(TEXTS[row.doc_id] or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == digest(",".join(map(str, ids)))
        assert row.decoded_sha256 == digest(library.decode(ids) if ids else "")


def test_ids_of_repeated_rows_and_empty_tables(spark, model, library):
    twice = documents(spark, [(1, "same words same words"), (1, "same words same words"), (None, "no id")])
    got = [tuple(r) for r in encode_texts(twice.withColumn("ids", twice.text), model).collect()]
    assert got == [(1, library.encode("same words same words"))] * 2 + [(None, library.encode("no id"))]
    assert encoding_report(twice.limit(0), model).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet=st.one_of(st.sampled_from(" ▁ab\n"), st.characters(codec="utf-8"))), max_size=5))
def test_any_text(encoder, texts):
    assert encoder.by_word
    assert encoder.encode(texts).to_pylist() == encoder.processor.encode(texts)
