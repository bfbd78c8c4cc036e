"""Winnowed document fingerprints.

Every run of five words gets a hash.  From each window of eight consecutive hashes the smallest
is kept, the rightmost one if several are equal, together with its position.  Two texts that
share a passage of 12 words therefore always share a kept hash, while only about two hashes in
nine are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, WINDOW = 5, 8
#: A word is a run of other characters than spaces; characters of scripts that are written
#: without spaces are words of their own.
WORD = r"[぀-ヿ㐀-鿿฀-๿]|[^\s぀-ヿ㐀-鿿฀-๿]+"
_LOW = 2**32 - 1


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once for all its uses in ``body``."""
    return F.transform(F.array(value), body)[0]


def _with_later(values: Column, distance: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine every element with the one ``distance`` places later; the last ones drop out."""
    return _let(values, lambda a: F.zip_with(
        F.slice(a, 1, F.greatest(F.size(a) - distance, F.lit(0))),
        F.slice(a, distance + 1, F.size(a)), combine))


def _spans(values: Column, length: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combine every ``length`` consecutive elements in about log2(length) passes.

    Spans of doubled length grow out of two neighbours; the halves of the last step may overlap,
    which makes no difference to a minimum.
    """
    width = 1
    while width * 2 <= length:
        values, width = _with_later(values, width, combine), width * 2
    return _with_later(values, length - width, combine) if width < length else values


def winnow(text: Column) -> Column:
    """Fingerprint of a text: an array of ``hash`` (31 bits) and ``position`` (from 0, in words).

    Texts shorter than a gram are one gram, and fewer grams than a window are one window.  Null
    and texts without words have an empty fingerprint.
    """
    return F.transform(_packed(text), lambda v: F.struct(
        F.shiftright(v, 32).cast("int").alias("hash"),
        (F.lit(_LOW) - v.bitwiseAND(F.lit(_LOW))).cast("int").alias("position")))


def _packed(text: Column) -> Column:
    """The fingerprint with hash and reversed position packed into one long each.

    The smaller of two such numbers has the smaller hash or, with equal hashes, stands further
    right, so one comparison applies the rule for ties.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))

    def grams(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        pairs = _with_later(hashes, 1, lambda a, b: F.xxhash64(a, b))
        fours = _with_later(pairs, 2, lambda a, b: F.xxhash64(a, b))
        fives = _with_later(fours, 1, lambda a, b: F.xxhash64(a, b))
        return F.when(F.size(words) >= GRAM, fives).when(
            F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(
            F.expr("cast(array() as array<bigint>)"))

    packed = _let(words, lambda w: F.transform(grams(w), lambda h, i: F.shiftleft(
        F.shiftrightunsigned(h, 33), 32).bitwiseOR(F.lit(_LOW) - i.cast("long"))))
    least = _let(packed, lambda p: F.when(
        F.size(p) >= WINDOW, _spans(p, WINDOW, lambda a, b: F.least(a, b))).when(
        F.size(p) > 0, F.array(F.array_min(p))).otherwise(p))
    return F.array_distinct(least)


def likeness(one: Column, other: Column) -> Column:
    """Share of common hashes among all hashes of two arrays; 1 if both are empty."""
    return _let(F.array(one, other), lambda p: F.when(F.size(p[0]) + F.size(p[1]) == 0, 1.0)
                .otherwise(F.size(F.array_intersect(p[0], p[1]))
                           / F.size(F.array_union(p[0], p[1]))))


def _hashes(packed: Column) -> Column:
    return F.transform(packed, lambda v: F.shiftright(v, 32).cast("int"))


def beside_next(documents: DataFrame, columns: dict[str, str],
                derived: dict[str, Column] | None = None) -> DataFrame:
    """Add to every document values of the next one by descending ``doc_id``.

    ``columns`` maps new names to the columns whose next value they hold; ``derived`` columns are
    computed once the rows lie in their ranges, and so aren't shuffled.  The first document
    follows the last.  Rows without an id come last, and rows with equal ids are ordered by text.

    Documents are cut into ranges of ids that are sorted side by side.  The highest document of a
    range is also handed, as a guest, to the range whose last row it follows.
    """
    parts = 4 * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.withColumn("_key", F.coalesce("doc_id", F.lit(-2**63)))
    steps = [i / parts for i in range(1, parts)]
    cuts = sorted({int(c) for c in keyed.agg(
        F.percentile_approx("_key", steps, 100 * parts)).first()[0] or []})
    place = F.size(F.filter(F.array(*[F.lit(c).cast("long") for c in cuts]),
                            lambda c: c < F.col("_key"))) if cuts else F.lit(0)
    tops = sorted((r["_range"], r["top"]) for r in keyed.groupBy(place.alias("_range"))
                  .agg(F.max("_key").alias("top")).collect())
    host = {top: tops[(i + 1) % len(tops)][0] for i, (_, top) in enumerate(tops)}
    seats = F.array(F.struct(place.alias("range"), F.lit(False).alias("guest")))
    if host:
        hosts = F.create_map(*[F.lit(v).cast(kind) for pair in host.items()
                               for v, kind in zip(pair, ("long", "int"))])
        seats = F.when(F.col("_key").isin(list(host)), F.concat(seats, F.array(F.struct(
            F.element_at(hosts, F.col("_key")).alias("range"), F.lit(True).alias("guest"))))
            ).otherwise(seats)
    dealt = keyed.withColumn("_seat", F.explode(seats)).repartition(F.col("_seat.range"))
    dealt = dealt.withColumns(derived or {})
    order = (Window.partitionBy("_seat.range")
             .orderBy("_seat.guest", F.col("_key").desc(), "text"))
    for name, column in columns.items():
        dealt = dealt.withColumn(name, F.lead(column).over(order))
    return dealt.where(~F.col("_seat.guest")).drop("_seat", "_key")


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited form of it, and compare them.

    The edited text has the last third of its code points replaced by the beginning of the next
    document (by descending ``doc_id``).  ``near_edited`` and ``near_next`` are the likeness of the
    document's fingerprint to that of its edited text and of the next document.  Fingerprints are
    written as the kept hashes in hexadecimal, in text order; null texts count as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = beside_next(texts, {"next_text": "text", "following": "own"},
                       {"own": _hashes(_packed(F.col("text")))})
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - third),
                      F.substring("next_text", F.lit(1), third))
    written = lambda hashes: F.array_join(F.transform(hashes, lambda h: F.hex(h)), " ")
    rows = (rows.withColumn("edited", edited)
            .withColumn("changed", _hashes(_packed(F.col("edited")))))
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        written(F.col("own")).alias("fingerprint"),
        written(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
