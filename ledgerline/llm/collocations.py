"""Collocations: phrases whose words occur together far more often than apart.

Texts are dealt into shards of a few megabytes.  Each shard enumerates its phrases from an FM-index
(``phrase_index``) and sends every distinct one once, as a 64-bit code with its count, packed with
the others of the same code range.  Each range sums the counts over all shards; of the phrases that
are frequent enough, one shard that holds the phrase is asked for its words.  Only frequent phrases
ever become rows, and every part of a frequent phrase is frequent itself, so that scores need
nothing else.

Phrases are told apart by their codes.  With D distinct phrases, F of them frequent, a count is wrong
with a chance of about D * F / 2**64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.exchange import lookup
from ledgerline.llm.phrase_index import enumerate_phrases
from ledgerline.llm.words import Words, mix, slices, split_words
from ledgerline.session import checkpoint_root

#: What ends a piece of text, as a character class; phrases don't cross it.
PIECE_ENDS = r"[.,;:!?\x0A-\x0D]"
UNKNOWN_LANGUAGE = "und"
_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(10, 14)]] = True
_SEPARATORS = _CUTS.copy()
_SEPARATORS[[32, 9]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CODEC = pa.Codec("zstd", 1)
_SHARD_BYTES, _RANGE_BYTES, _LONG_TEXT = 1 << 23, 1 << 25, 1 << 20
_SENT = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("codes", pa.binary()),
                   ("counts", pa.binary())])


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, highest first, which compresses well when they are sorted or small."""
    planes = values.astype(values.dtype.newbyteorder(">")).view(np.uint8).reshape(len(values), -1).T
    return _CODEC.compress(planes.tobytes(), asbytes=True)


def _unpacked(packed: bytes, kind: str, count: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(_CODEC.decompress(packed, count * width), np.uint8).reshape(width, count)
    return np.ascontiguousarray(planes.T).view(np.dtype(kind).newbyteorder(">"))[:, 0].astype(kind)


def _language_codes(languages: pa.ChunkedArray) -> np.ndarray:
    """A 64-bit code of each row's language."""
    coded = languages.combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    digests = [hashlib.blake2b(v.encode(), digest_size=8).digest() for v in coded.dictionary.to_pylist()]
    return np.frombuffer(b"".join(digests), np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _shard_texts(table: pa.Table) -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
    """Words of a few texts at a time, their codes in their language, and the code of each text's language."""
    texts = table.column("text").cast(pa.large_string()).combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    languages = _language_codes(table.column("lang"))
    for i, j in slices(texts):
        words = split_words(texts[i:j], separators=_SEPARATORS)
        yield words, mix(words.codes ^ languages[i:j][words.text_index]), languages[i:j]


def _phrase_codes(codes: np.ndarray, longest: int) -> Iterator[np.ndarray]:
    """Codes of the phrases of 1 to ``longest`` words that start at each word."""
    total = codes
    yield total
    for length in range(2, longest + 1):
        total = mix(total[:-1] * _BASE + codes[length - 1:])
        yield total


def _piece_starts(words: Words) -> np.ndarray:
    """Whether each word is the first of its piece of text."""
    passed = np.cumsum(_CUTS[words.data], dtype=np.int32)[words.starts]
    first = np.ones(len(passed), bool)
    first[1:] = passed[1:] != passed[:-1]
    first[words.bounds[:-1][words.bounds[:-1] < len(first)]] = True
    return first


def count_in_shard(shard: int, table: pa.Table, parts: int, longest: int) -> pa.Table:
    """All distinct phrases of a shard with their counts, packed by code range.

    The empty phrase stands for all words of a language.
    """
    found = [(codes, _piece_starts(words), languages, np.diff(words.bounds))
             for words, codes, languages in _shard_texts(table)]
    codes, first, languages, sizes = (np.concatenate(a) for a in zip(*found))
    if not len(codes):
        return _SENT.empty_table()
    vocabulary, ids = np.unique(codes, return_inverse=True)
    sequence = np.zeros(len(ids) + int(first.sum()), np.int64)
    sequence[np.arange(len(ids)) + np.cumsum(first) - 1] = ids + 1
    word = np.cumsum(sequence != 0) - 1
    every, text = np.unique(languages, return_inverse=True)
    sent, counts = [every], [np.bincount(text, sizes).astype(np.int64)]
    for phrases, at in zip(enumerate_phrases(sequence, longest), _phrase_codes(codes, longest)):
        sent.append(at[word[phrases.places]])
        counts.append(phrases.counts)
    sent, counts = np.concatenate(sent), np.concatenate(counts)
    order = np.argsort(sent)
    sent, counts = sent[order], counts[order].astype(np.uint32)
    edges = np.arange(1, parts, dtype=np.uint64) << np.uint64(65 - parts.bit_length())
    cuts = [0, *np.searchsorted(sent, edges).tolist(), len(sent)]
    spans = [(part, i, j) for part, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    return pa.table([[part for part, _, _ in spans], [shard] * len(spans),
                     [(j - i).to_bytes(4, "big") + _packed(sent[i:j]) for _, i, j in spans],
                     [_packed(counts[i:j]) for _, i, j in spans]], schema=_SENT)


def frequent_in_range(table: pa.Table, least: int) -> pa.Table:
    """Phrases of a code range that occur ``least`` times in all, each with one shard that has it."""
    sizes = [int.from_bytes(c[:4], "big") for c in table.column("codes").to_pylist()]
    codes = np.concatenate([_unpacked(c[4:], "u8", n) for c, n in zip(table.column("codes").to_pylist(), sizes)])
    counts = np.concatenate([_unpacked(c, "u4", n) for c, n in zip(table.column("counts").to_pylist(), sizes)])
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    totals = np.add.reduceat(counts[order].astype(np.int64), starts)
    holders = np.diff(starts, append=len(codes))
    kept = totals >= least
    starts, holders = starts[kept], holders[kept]
    # Common phrases are in all shards; the code decides which is asked, so that all get a share.
    asked = order[starts + (codes[starts] % holders.astype(np.uint64)).astype(np.int64)]
    shards = np.repeat(table.column("shard").to_numpy(), sizes)
    return pa.table({"shard": shards[asked], "code": codes[starts].view(np.int64), "total": totals[kept]})


def name_phrases(table: pa.Table, asked: pa.Table, longest: int) -> pa.Table:
    """Language and words of the phrases that a shard is asked for."""
    wanted = asked.column("code").to_numpy().view(np.uint64)
    order = np.argsort(wanted)
    wanted, totals = wanted[order], asked.column("total").to_numpy()[order]
    rows, open_, first_text = [], np.ones(len(wanted), bool), 0
    languages, table = table.column("lang"), table if len(wanted) else table.slice(0, 0)

    def new(codes: np.ndarray) -> Iterator[tuple[int, int]]:
        at, there = lookup(wanted, codes)
        there = np.flatnonzero(there)
        there = there[open_[at[there]]]
        which, where = np.unique(at[there], return_index=True)
        open_[which] = False
        return zip(which.tolist(), there[where].tolist())

    for words, codes, of_text in _shard_texts(table):
        rows += [(languages[first_text + text].as_py(), "", 0, totals[i]) for i, text in new(of_text)]
        for length, at in enumerate(_phrase_codes(codes, longest), 1):
            for i, word in new(at):
                text = np.searchsorted(words.bounds, word, side="right") - 1
                spans = zip(words.starts[word:word + length], words.ends[word:word + length])
                phrase = b" ".join(words.data[a:b].tobytes().lower() for a, b in spans)
                rows.append((languages[first_text + int(text)].as_py(), phrase.decode(), length, totals[i]))
        first_text += len(of_text)
    columns = list(zip(*rows)) or [[]] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))],
                    names=["lang", "phrase", "words", "total"])


def _in_shards(documents: DataFrame) -> tuple[DataFrame, int]:
    """``lang`` and ``text`` dealt into shards, long texts cut between pieces, and the code ranges to use."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ends = PIECE_ENDS[1:-1]
    blocks = F.regexp_extract_all("text", F.lit(rf"[\s\S]{{0,{_LONG_TEXT}}}[{ends}]|[^{ends}]+"), F.lit(0))
    rows = documents.select(
        "doc_id", F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.posexplode(F.when(F.length("text") > _LONG_TEXT, blocks).otherwise(F.array("text"))).alias("block", "text"))
    shard = F.pmod(F.xxhash64("doc_id", "block", "text"), F.lit(size // _SHARD_BYTES + 1)).cast("int")
    return (rows.filter(F.col("text").isNotNull()).select("lang", "text", shard.alias("shard")),
            1 << max(6, (size // _RANGE_BYTES).bit_length()))


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """Phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase`` (words in lower case A-Z, joined by a space), ``words`` (their
    number) and ``total``.  Overlapping occurrences all count.  The row with the empty phrase holds
    the number of all words of the language.  Null texts have no words, and a null language is
    ``und``.
    """
    shards, parts = _in_shards(documents)
    packed = shards.groupBy("shard").applyInArrow(
        lambda key, table: count_in_shard(key[0].as_py(), table, parts, longest),
        "part int, shard int, codes binary, counts binary")
    frequent = packed.groupBy("part").applyInArrow(
        lambda table: frequent_in_range(table, least), "shard int, code bigint, total bigint")
    return shards.groupBy("shard").cogroup(frequent.groupBy("shard")).applyInArrow(
        lambda table, asked: name_phrases(table, asked, longest),
        "lang string, phrase string, words int, total bigint")


def _span(first: int, length: int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def best_cuts(phrases: DataFrame, longest: int) -> DataFrame:
    """Candidates with the cut that binds them least: ``l`` and ``r`` count the two parts.

    Ties go to the shorter first part.
    """
    cuts = range(1, longest)
    sides = [F.when(F.col("words") > k, F.struct(F.lit(f"{side}{k}").alias("slot"), part.alias("part")))
             for k in cuts for side, part in (("l", _span(1, k)), ("r", _span(k + 1, longest)))]
    parts = phrases.filter("words > 1").withColumn("side", F.explode(F.array_compact(F.array(*sides))))
    known = phrases.filter("words > 0").select("lang", F.col("phrase").alias("_part"), F.col("total").alias("_count"))
    parts = parts.select("lang", "phrase", "words", F.col("total").alias("a"), "side.*")
    counted = (parts.join(known.withColumnRenamed("lang", "_lang"), F.expr("lang = _lang AND part = _part"))
               .groupBy("lang", "phrase", "words", "a")
               .agg(*[F.max(F.when(F.col("slot") == f"{side}{k}", F.col("_count"))).alias(f"{side}{k}")
                      for k in cuts for side in "lr"]))
    scored = [F.when(F.col("words") > k, F.struct(
        F.expr(f"cast(2000000 * cast(a AS decimal(20)) div cast(l{k} + r{k} AS decimal(20)) AS bigint)").alias("score"),
        F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))) for k in cuts]
    return counted.withColumn("cut", F.array_min(F.array(*scored))).select("lang", "phrase", "words", "a", "cut.*")


def inside_longer(phrases: DataFrame, longest: int) -> DataFrame:
    """For candidates inside longer ones: the largest count of a longer one, as ``longer``."""
    spans = [F.when(F.col("words") >= max(length + 1, first + length - 1), _span(first, length))
             for length in range(2, longest) for first in range(1, longest - length + 2)]
    shorter = phrases.filter("words > 2").select("lang", "total", "words", F.explode(F.array_compact(F.array(*spans))).alias("phrase"))
    return shorter.groupBy("lang", "phrase").agg(F.max("total").alias("longer"))


def collocations(documents: DataFrame, least: int = 30, longest: int = 4, top: int = 2000) -> DataFrame:
    """The best ``top`` collocations of every language.

    Candidates are phrases of 2 to ``longest`` words that occur ``least`` times or more.  The score is
    2,000,000 times the share of the phrase in the occurrences of its two parts, at the cut where that
    is lowest.  A phrase goes if a longer candidate around it occurs at least 80 % as often.  Returns
    ``lang``, ``rank``, ``phrase``, ``a`` (occurrences), ``l``, ``r``, ``n`` (words of the language)
    and ``score``.  Equal scores go by ``a``, then by phrase.  No documents give no rows.
    """
    checkpoint_root(documents.sparkSession)
    phrases = frequent_phrases(documents, least, longest).checkpoint()
    words = phrases.filter("words = 0").select("lang", F.col("total").alias("n"))
    kept = (best_cuts(phrases, longest).join(inside_longer(phrases, longest), ["lang", "phrase"], "left")
            .filter("longer IS NULL OR 5 * cast(longer AS decimal(20)) < 4 * cast(a AS decimal(20))"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= top)
            .join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
