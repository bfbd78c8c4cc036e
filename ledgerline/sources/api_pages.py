"""Order API response pages: JSON bodies to typed order-event rows.

Bodies are parsed once into Spark's ``VARIANT`` type, which keeps each
JSON value's own type and exact decimal digits.  A field is taken only
when its JSON type is the expected one (a quoted number where a number is
due gives NULL), and every step stays a built-in, code-generated
expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Item fields and their target types.
ORDER_FIELDS = (
    ("event_id", "bigint"), ("order_id", "string"), ("customer_id", "string"),
    ("product_id", "string"), ("warehouse_id", "string"), ("order_date", "string"),
    ("delivery_date", "string"), ("quantity", "int"), ("unit_price", "decimal(10,2)"),
    ("discount", "decimal(5,2)"), ("order_status", "string"),
    ("order_updated_at", "timestamp_utc"),
)
PAGE_ROW_COLUMNS = ["page_id", "item_no", "run_id"] + [name for name, _ in ORDER_FIELDS]


def typed_field(item: Column, key: str, kind: str) -> Column:
    """One item field, NULL when absent, JSON null or of the wrong JSON type."""
    path = f"$.{key}"
    json_type = F.schema_of_variant(F.variant_get(item, path, "variant"))
    if kind == "string":
        return F.when(json_type == "STRING", F.variant_get(item, path, "string"))
    if kind in ("bigint", "int"):
        return F.when(json_type.isin(*INTEGER_TYPES), F.try_variant_get(item, path, kind))
    if kind.startswith("decimal"):
        numeric = json_type.startswith("DECIMAL") | json_type.isin(*INTEGER_TYPES, "DOUBLE")
        return F.when(numeric, F.try_variant_get(item, path, kind))
    if kind == "timestamp_utc":
        text = F.when(json_type == "STRING", F.variant_get(item, path, "string"))
        wall_clock = F.regexp_replace(text, "Z$", "")
        return F.when(text.endswith("Z"), wall_clock.try_cast("timestamp_ntz"))
    raise ValueError(f"unknown field kind {kind!r}")


def page_document(body: str = "body") -> Column:
    """The JSON value of a response body, or NULL when the body is anything but one JSON value.

    The parser stops behind the first value.  The body is therefore read as a field of a larger
    object whose last field must be found too, which text behind the body makes impossible.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body": '), body, F.lit(', "length": '), F.length(body), F.lit("}")))
    ended = F.try_variant_get(whole, "$.length", "bigint") == F.length(body)
    return F.when(ended, F.variant_get(whole, "$.body", "variant"))


def parse_order_pages(pages: DataFrame, keep: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split successful pages into order-event rows and rejected pages.

    Returns ``(rows, rejects)``.  A body that is not JSON, or has no
    ``data`` array, is rejected with its page id and a reason.  Each array
    element gives one row with its 1-based ``item_no``; nothing is
    deduplicated, so a page fetched twice yields its rows twice.  ``keep``
    names further page columns for the rows.
    """
    ok = pages.filter(F.col("http_status") == 200).withColumn("_doc", page_document())
    data_type = F.schema_of_variant(F.variant_get("_doc", "$.data", "variant"))
    has_array = F.coalesce(data_type.startswith("ARRAY"), F.lit(False))
    rejects = (ok.filter(~has_array)
                 .select("page_id", "run_id",
                         F.when(F.col("_doc").isNull(), F.lit("invalid_json"))
                          .otherwise(F.lit("no_data_array")).alias("reason")))
    items = (ok.filter(has_array)
               .select("page_id", "run_id", *keep,
                       F.posexplode(F.variant_get("_doc", "$.data", "array<variant>"))
                        .alias("pos", "_item")))
    rows = items.select("page_id", (F.col("pos") + 1).cast("int").alias("item_no"), "run_id",
                        *[typed_field(F.col("_item"), name, kind).alias(name)
                          for name, kind in ORDER_FIELDS], *keep)
    return rows, rejects
