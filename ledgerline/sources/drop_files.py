"""Inventory CSV drops delivered as raw lines: parse, type and reject malformed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import strict_date

# Header order of a stock drop file.
DROP_COLUMNS = ("product_id", "warehouse_id", "snapshot_date", "stock_on_hand",
                "reorder_threshold", "units_received", "units_dispatched")
COUNT_COLUMNS = DROP_COLUMNS[3:]
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_VALUE = "bad_value"


def _count_ok(field: Column) -> Column:
    """Empty (NULL) or an optional minus sign and digits that fit an int."""
    return (field == "") | (field.rlike(r"^-?\d+$") & field.try_cast("int").isNotNull())


def parse_drop_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(rows, rejects)`` from the lines of every drop file.

    Line 1 of each file is its header.  A trailing carriage return is
    dropped and lines left empty are skipped; fields split on commas and
    lose one pair of surrounding double quotes.
    """
    body = (lines.filter(F.col("line_no") > 1)
                 .withColumn("_line", F.regexp_replace("line", "\r$", ""))
                 .filter(F.col("_line") != ""))
    fields = F.transform(F.split(F.col("_line"), ",", -1),
                         lambda f: F.regexp_replace(f, r'^"(.*)"$', "$1"))
    body = body.withColumn("_f", fields)
    f = [F.col("_f")[i] for i in range(len(DROP_COLUMNS))]
    valid = ((f[0] != "") & (f[1] != "") & strict_date(f[2]).isNotNull())
    for i in range(3, len(DROP_COLUMNS)):
        valid = valid & _count_ok(f[i])
    reason = (F.when(F.size("_f") != len(DROP_COLUMNS), F.lit(WRONG_FIELD_COUNT))
               .when(~valid, F.lit(BAD_VALUE)))
    tagged = body.withColumn("reason", reason)
    typed = [f[0].alias("product_id"), f[1].alias("warehouse_id"),
             strict_date(f[2]).alias("snapshot_date")]
    typed += [F.when(f[i] != "", f[i].try_cast("int")).alias(DROP_COLUMNS[i])
              for i in range(3, len(DROP_COLUMNS))]
    rows = (tagged.filter(F.col("reason").isNull())
                  .select("file_name", "line_no", *typed, "received_at"))
    rejects = tagged.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                                "reason", "received_at")
    return rows, rejects
