"""Exchange of hash codes between chunks of a corpus.

Some questions about a text depend on all others: how often is this word sequence seen, has it
occurred before?  Documents are dealt into chunks that fit in memory.  Each chunk sends every
distinct code once, packed with those of the same code range; each range is settled as a whole
and answers every chunk that asked.  A code that fills a third of the corpus so costs one entry
for each chunk, and codes travel compressed in binary columns instead of a row each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACKED = "part int, chunk int, codes binary, first binary, second binary"
_CODEC = pa.Codec("zstd", 1)
_SCHEMA = pa.schema([("part", pa.int32()), ("chunk", pa.int32()), ("codes", pa.binary()),
                     ("first", pa.binary()), ("second", pa.binary())])


def in_chunks(documents: DataFrame, chunks: int, *more: str) -> DataFrame:
    """``doc_id``, ``text``, ``place``, ``chunk`` and ``more`` columns of all documents.

    ``place`` is the id, by which chunks are dealt.  Rows without one get a place behind all ids up
    to 2**62, from their text.
    """
    late = F.shiftrightunsigned(F.xxhash64("text"), 2).bitwiseOR(F.lit(2**62))
    rows = documents.select("doc_id", "text", F.coalesce("doc_id", late).alias("place"), *more)
    return rows.withColumn("chunk", F.pmod(F.xxhash64("place"), F.lit(chunks)).cast("int"))


def chunk_count(documents: DataFrame, size: int = 1 << 21) -> int:
    """Chunks of one to two times ``size`` bytes of text on average; a power of two, and 16 at least.

    Every document counts for 100 bytes more, so that many short ones don't meet in one chunk.
    """
    total = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100)).first()[0] or 0
    return 1 << max(16, total // size).bit_length() - 1


def shortened(codes: np.ndarray, parts: int, bits: int = 48) -> np.ndarray:
    """Codes without the bits that don't travel: ``bits`` (48 at most) and those of the range are kept."""
    lost = max(0, 65 - bits - parts.bit_length())
    return codes >> np.uint64(lost) << np.uint64(lost)


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, all highest bytes first and so on, as these compress well."""
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width)[:, ::-1].T.tobytes()
    return len(values).to_bytes(4, "little") + _CODEC.compress(planes, asbytes=True) if planes else b""


def _expanded(packed: bytes, kind: np.dtype) -> np.ndarray:
    if not packed:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    planes = _CODEC.decompress(packed[4:], width * int.from_bytes(packed[:4], "little"))
    planes = np.frombuffer(planes, np.uint8).reshape(width, -1)[::-1].T
    return np.ascontiguousarray(planes).reshape(-1).view(kind)


def _written(codes: np.ndarray, parts: int) -> bytes:
    """Sorted codes of one range as the steps from each to the next."""
    inner = codes << np.uint64(parts.bit_length() - 1) >> np.uint64(16)
    return _squeezed(np.diff(inner, prepend=np.uint64(0)))


def _read(packed: bytes, part: int, parts: int) -> np.ndarray:
    bits = parts.bit_length() - 1
    inner = np.cumsum(_expanded(packed, np.uint64), dtype=np.uint64) << np.uint64(16) >> np.uint64(bits)
    return inner | np.uint64(part << (64 - bits))


def pack(chunk: int, parts: int, codes: np.ndarray, first: np.ndarray | None = None,
         second: np.ndarray | None = None) -> pa.Table:
    """A row for each code range in use, of ``parts`` (a power of two), with its share of the codes.

    ``codes`` are sorted, distinct and ``shortened``; ``first`` and ``second`` belong to them.  No
    more rows than codes arise, however many ranges there are.
    """
    edges = np.arange(1, parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())
    cuts = [0, *np.searchsorted(codes, edges).tolist(), len(codes)]
    spans = [(part, i, j) for part, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    values = lambda a: [b"" if a is None else _squeezed(a[i:j]) for _, i, j in spans]
    return pa.table([pa.array([part for part, _, _ in spans], pa.int32()),
                     pa.array([chunk] * len(spans), pa.int32()),
                     pa.array([_written(codes[i:j], parts) for _, i, j in spans], pa.binary()),
                     pa.array(values(first), pa.binary()), pa.array(values(second), pa.binary())],
                    schema=_SCHEMA)


def unpack_codes(table: pa.Table, parts: int) -> np.ndarray:
    """The codes of all rows; sorted if the rows are those of one chunk in order of ``part``."""
    rows = zip(table.column("codes").to_pylist(), table.column("part").to_pylist())
    return np.concatenate([_read(c, p, parts) for c, p in rows] or [np.zeros(0, np.uint64)])


def unpack(table: pa.Table, name: str, kind: np.dtype) -> np.ndarray:
    """The packed values of all rows of a column, one after another."""
    return np.concatenate([np.zeros(0, kind), *(_expanded(v, kind) for v in table.column(name).to_pylist())])


def ask(chunked: DataFrame, question: Callable[[int, pa.Table], pa.Table]) -> DataFrame:
    """What ``question(chunk, documents)`` packs for every chunk."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        return question(key[0].as_py(), table)
    return chunked.groupBy("chunk").applyInArrow(run, PACKED)


def settle(packed: DataFrame, parts: int, kinds: tuple, answer: Callable[..., tuple]) -> DataFrame:
    """Answer all chunks for every code range.

    ``answer(codes, first, second)`` gets the entries of a range, sorted by code.  It returns which
    entries go back to the chunks that sent them, and up to two arrays of values for all entries.
    If it returns None for the former, all values go back without the codes, in the order in which
    the chunk sent them.  ``kinds`` are the types of the values sent.
    """
    def run(key: tuple, table: pa.Table) -> pa.Table:
        part = key[0].as_py()
        sent = [_read(c, part, parts) for c in table.column("codes").to_pylist()]
        owner = np.repeat(np.arange(len(sent)), [len(c) for c in sent])
        codes = np.concatenate(sent)
        order = np.argsort(codes, kind="stable")
        keep, *values = answer(codes[order], *(unpack(table, name, kind)[order] for name, kind in
                                               zip(("first", "second"), kinds)))
        with_codes, keep = keep is not None, slice(None) if keep is None else keep
        back = np.argsort(order[keep], kind="stable")
        kept = order[keep][back]
        cuts = np.searchsorted(owner[kept], np.arange(len(sent) + 1)).tolist()
        spans = [(row, i, j) for row, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
        chunks = table.column("chunk").to_pylist()
        values = [v[keep][back] for v in values]
        columns = [pa.array([_squeezed(v[i:j]) for _, i, j in spans], pa.binary()) for v in values]
        columns += [pa.array([b""] * len(spans), pa.binary())] * (2 - len(values))
        return pa.table([pa.array([part] * len(spans), pa.int32()),
                         pa.array([chunks[row] for row, _, _ in spans], pa.int32()),
                         pa.array([_written(codes[kept[i:j]], parts) if with_codes else b""
                                   for _, i, j in spans], pa.binary()),
                         *columns], schema=_SCHEMA)
    return packed.groupBy("part").applyInArrow(run, PACKED)


def with_answers(chunked: DataFrame, answers: DataFrame,
                 finish: Callable[[int, pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Result of ``finish(chunk, documents, answers)`` for every chunk, answers in code order."""
    def run(key: tuple, documents: pa.Table, answered: pa.Table) -> pa.Table:
        return finish(key[0].as_py(), documents, answered.sort_by("part"))
    return (chunked.groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(run, schema))


def runs(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every run of equal values in a sorted array, and the run of every element."""
    new = np.ones(len(codes), bool)
    new[1:] = codes[1:] != codes[:-1]
    return np.flatnonzero(new), np.cumsum(new) - 1


def lookup(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
