"""Classification of columns that hold personal data, for catalogue tags and access rules.

Every text column of a table is profiled in one aggregation over all its
rows: the share of non-NULL values matching each personal-data pattern.
A column is tagged with the pattern most of its values match; columns
whose names mark a location or a person are tagged from the name when no
pattern decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Value patterns of personal data (Java regular expressions).
VALUE_PATTERNS = {
    "email": r"^[^@\s]+@[^@\s]+\.[^@\s]+$",
    "person_name": r"^\p{Lu}[\p{L}'-]+(?: \p{Lu}[\p{L}'-]+)+$",
    "phone": r"^(?:\+[0-9][0-9 ()-]{7,}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})$",
    "customer_identifier": r"^CU[0-9]+$",
}
# Column-name hints used when no value pattern reaches the threshold.
NAME_HINTS = {"city": "location", "address": "location", "customer_name": "person_name",
              "email": "email", "phone": "phone", "customer_id": "customer_identifier"}
THRESHOLD = 0.5


def profile_text_columns(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, pii_class, rows_checked, matched_share) per text column."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    aggs = []
    for name in columns:
        value = F.trim(F.col(name))
        aggs.append(F.count(F.col(name)).alias(f"{name}__n"))
        for kind, pattern in VALUE_PATTERNS.items():
            aggs.append(F.count_if(value.rlike(pattern)).alias(f"{name}__{kind}"))
    counts = df.agg(*aggs)
    rows = []
    for name in columns:
        for kind in VALUE_PATTERNS:
            rows.append(F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
                                 F.col(f"{name}__n").alias("rows_checked"),
                                 F.col(f"{name}__{kind}").alias("matched")))
    long = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    long = long.withColumn("share", F.when(F.col("rows_checked") > 0,
                                           F.col("matched") / F.col("rows_checked")))
    best = (long.groupBy("column_name", "rows_checked")
                .agg(F.max_by(F.struct("kind", "share"), "share").alias("b")))
    hint = F.lit(None).cast("string")
    for column, kind in NAME_HINTS.items():
        hint = F.when(F.col("column_name") == column, F.lit(kind)).otherwise(hint)
    pii = F.when(F.col("b.share") >= THRESHOLD, F.col("b.kind")).otherwise(hint)
    return best.select(F.lit(table).alias("table_name"), "column_name",
                       pii.alias("pii_class"), "rows_checked",
                       F.col("b.share").cast("double").alias("matched_share"))


def pii_column_scan(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table, df in tables.items():
        part = profile_text_columns(df, table)
        out = part if out is None else out.unionByName(part)
    return out
