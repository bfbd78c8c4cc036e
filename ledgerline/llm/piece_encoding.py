"""SentencePiece ids of texts, by a table of distinct marked words.

A SentencePiece model writes a text with a marker for every space and one more in front, and then
merges characters to pieces.  Where no piece has a marker behind another character, no merge crosses
from one word to the next, and a word gets the same pieces wherever it stands.  Each task so segments
a distinct word, markers in front included, once, and looks its ids up wherever it occurs.  Texts stay
where they are; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices

MARKER = "▁"
_MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
_IDS = pa.list_(pa.int32())


class PieceEncoder:
    """Ids of texts under a model, with a table of the words segmented so far.

    The table starts anew once it holds ``most_words``, which bounds memory and changes no result.
    """

    def __init__(self, model: bytes, most_words: int = 1 << 19):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.most_words = most_words
        self._clear()

    def _clear(self) -> None:
        # The library puts a marker in front itself, but gives nothing for an empty text.
        self.row = {MARKER: 0}
        self.ids = np.array([self.processor.piece_to_id(MARKER)], np.int32)
        self.edges = np.array([0, 1])

    @cached_property
    def by_word(self) -> bool:
        """Whether words can be segmented apart: markers only lead pieces, and texts are kept as they are."""
        pieces = (self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size()))
        probe = " a  ﬁ́ \t"
        return (not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
                and self.processor.normalize(probe) == MARKER + probe.replace(" ", MARKER))

    def encode(self, texts: list[str]) -> pa.Array:
        """Ids of every text, as the library itself gives them for the whole text."""
        if not self.by_word:
            return pa.array(self.processor.encode(texts, num_threads=1), _IDS)
        marked = [_MARKED_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        words = list(chain.from_iterable(marked))
        if len(self.row) > self.most_words:
            self._clear()
        self._segment(list(set(words) - self.row.keys()))
        rows = np.fromiter(map(self.row.__getitem__, words), np.int64, len(words))
        lengths = self.edges[rows + 1] - self.edges[rows]
        ends = np.append(0, np.cumsum(lengths))
        places = np.arange(ends[-1]) + np.repeat(self.edges[rows] - ends[:-1], lengths)
        of_text = ends[np.cumsum([0, *map(len, marked)])]
        return pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), pa.array(self.ids[places]))

    def _segment(self, words: list[str]) -> None:
        found = self.processor.encode([word[1:] for word in words], num_threads=1)
        self.row.update(zip(words, range(len(self.row), len(self.row) + len(words))))
        self.edges = np.append(self.edges, self.edges[-1] + np.cumsum([*map(len, found)], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the ``ids`` of every whole text, without begin or end ids.

    ``model`` is the content of a SentencePiece model file.  Null and empty texts have no ids.
    Repeated rows stay.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for i, j in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                ids = encoder.encode([text or "" for text in part.column("text").to_pylist()])
                yield pa.record_batch([part.column("doc_id"), ids], ["doc_id", "ids"])
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """All columns of ``encoded`` and the ``decoded`` text of its ``ids``; null ids give null."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = [None if ids is None else processor.decode(ids.values.to_numpy().tolist()) if len(ids) else ""
                     for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])
    kept = encoded.drop("decoded")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{columns}, decoded string")


def encoding_report(documents: DataFrame, model: bytes) -> DataFrame:
    """Number of ids of every document, and digests of its ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(documents, model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
