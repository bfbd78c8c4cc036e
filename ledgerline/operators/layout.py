"""Table layout: compaction into fewer files and Z-order clustering.

Both rewrite a table to a new location (never over itself) with the same
rows.  Parquet keeps min/max statistics per file and row group, so once
rows are clustered on the filter columns a scan skips the files whose
ranges miss the predicate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.storage import data_file_stats

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024
# Bits per column in the interleaved key: about 2^10 buckets per column, enough for 2^20 files.
ZORDER_BITS = 10


def compact_table(df: DataFrame, source_path: str, target_path: str,
                  target_bytes: int = DEFAULT_TARGET_BYTES) -> int:
    """Rewrite ``df`` (read from ``source_path``) into files near ``target_bytes``.

    The file count comes from the stored size, read from file metadata;
    a round-robin repartition gives files of equal row counts.
    """
    if source_path.rstrip("/") == target_path.rstrip("/"):
        raise ValueError("compaction writes to a new location")
    size = data_file_stats(df.sparkSession, source_path).bytes
    files = max(1, math.floor(size / target_bytes)) if size >= target_bytes else 1
    df.repartition(files).write.mode("overwrite").parquet(target_path)
    return files


def morton_key(ranks: Sequence[Column], bits: int = ZORDER_BITS) -> Column:
    """Interleave the lowest ``bits`` bits of each rank into one sortable key."""
    n = len(ranks)
    key = F.lit(0).cast("long")
    for bit in range(bits):
        for i, rank in enumerate(ranks):
            piece = F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1).cast("long")),
                                bit * n + (n - 1 - i))
            key = key.bitwiseOR(piece)
    return key


def _ranked(df: DataFrame, columns: Sequence[str], ranks: Sequence[str], bits: int) -> DataFrame:
    """Add to each row the share of rows with smaller values, in steps from 1 to 2**bits - 1.

    Columns with few distinct values so use the whole range too.  NULL has rank 0.
    """
    steps = (1 << bits) - 2
    ranked = df.select("*", *[F.col(c).cast("double").alias(r) for c, r in zip(columns, ranks)])
    quantiles = ranked.approxQuantile(list(ranks), [i / steps for i in range(1, steps)], 0.25 / steps)
    for rank, found in zip(ranks, quantiles):
        first = {border: i for i, border in reversed(list(enumerate(found or [0.0], 2)))}
        borders = sorted(first)
        # One rank for each bucket between borders, and the last for NaN.
        places = F.lit([1, *[first[border] for border in borders], steps + 1])
        bucket = Bucketizer(splits=[-math.inf, *borders, math.inf], inputCol=rank, outputCol=f"{rank}_bucket",
                            handleInvalid="keep")
        ranked = bucket.transform(ranked).withColumn(rank, F.when(F.col(rank).isNull(), 0).otherwise(
            places[F.col(f"{rank}_bucket").cast("int")]).cast("long")).drop(f"{rank}_bucket")
    return ranked


def zorder(df: DataFrame, columns: Sequence[str], files: int, bits: int = ZORDER_BITS) -> DataFrame:
    """Cluster rows on an interleaved (Z-order) key of numeric ``columns`` into ``files`` ranges.

    Values are ranked by approximate quantiles, so that columns with outliers, gaps or a few very
    frequent values are cut as finely as others.  This reads the columns once before the rewrite.
    """
    ranks = [f"__rank{i}" for i in range(len(columns))]
    keyed = _ranked(df, columns, ranks, bits).withColumn("__zkey", morton_key([F.col(r) for r in ranks], bits))
    return (keyed.repartitionByRange(files, "__zkey").sortWithinPartitions("__zkey")
                 .drop("__zkey", *ranks))


def sort_into_files(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Range-partition and sort on ``columns`` (NULLs first) into ``files`` files."""
    order = [F.col(c).asc_nulls_first() for c in columns]
    return df.repartitionByRange(files, *order).sortWithinPartitions(*order)
