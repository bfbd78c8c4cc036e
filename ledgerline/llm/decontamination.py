"""Find and remove benchmark passages in training documents.

The benchmark is cut into windows of 13 normalised words, which form a hash set that every
worker receives.  Each document is cut the same way and probes the set with the words of the
window themselves, so a hit is an exact match.  An item shorter than a window is one window of
its own length; it is compared with the first words of the document's windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.extra_columns import keeps_columns

WINDOW = 13
#: Words of ASCII letters and digits and of all other characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmarks with more windows than this are joined by a shuffle instead of a broadcast.
BROADCAST_WINDOWS = 1_000_000
#: Documents of more words are read in parts, each with the words that its last windows reach into.
PART = 2000


def normalised_words(text: Column) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(plain, F.lit(WORD), F.lit(0))


def _joined(words: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct (``item_id``, ``passage``, ``length``) windows; items without words give none."""
    items = (benchmark.select("item_id", normalised_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - window + 1))
    return (items.select("item_id", F.least(F.lit(window), F.size("words")).alias("length"),
                         F.explode(F.transform(starts, lambda i: _joined(F.col("words"), i, window)))
                         .alias("passage"))
            .distinct())


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Benchmark hits of every document.

    Returns one row for each distinct ``doc_id`` and text: ``text_hash`` (xxhash64 of the text),
    ``n_rows`` (how many rows are alike), ``n_words``, ``hits`` (sorted word positions, from 1,
    inside any occurrence of a window) and ``items`` (sorted ids, as text, of the items whose
    windows occur).  Null and empty texts have no words and no hits, and with an empty benchmark
    no document has any.
    """
    passages = (benchmark_windows(benchmark, window).groupBy("passage", "length")
                .agg(F.collect_set(F.col("item_id").cast("string")).alias("found")))
    sizes = {r["length"]: r["count"] for r in passages.groupBy("length").count().collect()}
    small = sum(sizes.values()) <= BROADCAST_WINDOWS
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                             normalised_words(F.col("text")).alias("words"))
    # The count stands before the explode, or every exploded row would carry the words of its document.
    words = words.select("*", F.size("words").alias("n_words"))
    offsets = F.sequence(F.lit(0), F.greatest(F.col("n_words") - 1, F.lit(0)), F.lit(PART))
    parts = words.select("doc_id", "text_hash", "n_words", F.explode(F.transform(
        offsets, lambda o: F.struct(o.alias("offset"),
                                    F.slice("words", o + 1, PART + window - 1).alias("words")))).alias("part"))
    parts = parts.select("doc_id", "text_hash", "n_words", "part.*")
    last = F.least(F.lit(PART), F.size("words") - min(sizes, default=window) + 1)
    probes = F.transform(F.sequence(F.lit(1), last), lambda i: _joined(F.col("words"), i, window))
    rows = parts.select("doc_id", "text_hash", "n_words", "offset",
                        F.posexplode_outer(F.when(last >= 1, probes)).alias("start", "probe"))
    matches = []
    for length in sorted(sizes):
        known = (passages.where(F.col("length") == length)
                 .select(F.col("passage").alias(f"passage{length}"),
                         F.struct("length", F.col("found").alias("items")).alias(f"match{length}")))
        key = F.col("probe") if length == window else F.substring_index("probe", " ", length)
        rows = rows.join(F.broadcast(known) if small else known,
                         key == F.col(f"passage{length}"), "left")
        matches.append(F.col(f"match{length}"))
    nothing = F.expr("cast(array() as array<struct<length int, items array<string>>>)")
    found = F.filter(F.array(*matches), lambda m: m.isNotNull()) if matches else nothing
    first = F.col("offset") + F.coalesce("start", F.lit(0)) == 0
    rows = rows.where(first | F.coalesce(F.lit(None), *matches).isNotNull())
    reach = F.array_max(F.transform("found", lambda m: m["length"]))
    hits = F.when(F.size("found") > 0, F.sequence(F.col("offset") + F.col("start") + 1,
                                                      F.col("offset") + F.col("start") + reach))
    items = F.flatten(F.transform("found", lambda m: m["items"]))
    return (rows.withColumn("found", found)
            .groupBy("doc_id", "text_hash", "n_words")
            .agg(F.count_if(first).alias("n_rows"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(hits)))).alias("hits"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set(items)))).alias("items")))


def contaminated(least_share: float = 0.05) -> Column:
    """Whether benchmark passages make up at least this share of a document's words."""
    return (F.size("hits") > 0) & (F.size("hits") >= F.lit(least_share) * F.col("n_words"))


@keeps_columns
def remove_documents(documents: DataFrame, benchmark: DataFrame,
                     least_share: float = 0.05) -> DataFrame:
    """Drop contaminated documents and leave all others, and all columns, as they are.

    Null and empty texts stay.  Rows with equal ids are judged by their own texts; repeated rows stay
    or go together.
    """
    bad = (find_passages(documents, benchmark).where(contaminated(least_share))
           .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")))
    return documents.join(bad, F.col("doc_id").eqNullSafe(F.col("_id"))
                          & (F.xxhash64("text") == F.col("_hash")), "left_anti")


@keeps_columns
def remove_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Cut every word inside a benchmark passage out of ``text``, with the characters before it."""
    found = (find_passages(documents, benchmark).where(F.size("hits") > 0)
             .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "hits"))
    upper_too = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    separator = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*"
    pieces = F.regexp_extract_all("text", F.lit(f"{separator}{upper_too}+"), F.lit(0))
    kept = F.transform(F.array_except(F.sequence(F.lit(1), F.size(pieces)), F.col("hits")),
                       lambda i: F.get(pieces, i - 1))
    tail = F.regexp_extract("text", f"{separator}$", 0)
    return (documents.join(found, F.col("doc_id").eqNullSafe(F.col("_id"))
                           & (F.xxhash64("text") == F.col("_hash")), "left")
            .withColumn("text", F.when(F.col("hits").isNull(), F.col("text"))
                        .otherwise(F.concat(F.array_join(kept, ""), tail)))
            .select(*documents.columns))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    found = find_passages(documents, benchmark)
    return (found.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("n_rows").cast("int"))))
            .select("doc_id", F.col("n_words").cast("long").alias("n_words"),
                    F.size("hits").cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                    ((F.size("hits") > 0) & (20 * F.size("hits") >= F.col("n_words")))
                    .alias("contaminated")))
