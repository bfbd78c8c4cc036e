"""Columns of documents that an operator doesn't know pass through it untouched."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN = ("doc_id", "text", "lang", "source")
OTHERS = "_others"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` see only ``KNOWN`` columns of the documents, its first argument.

    All others travel as the fields of one struct, so that no name of theirs can clash with one that
    the operator uses.  The result has the columns of the documents, in their order, and then those
    that the operator adds.
    """
    @wraps(operator)
    def run(documents: DataFrame, *arguments, **options) -> DataFrame:
        known = [name for name in documents.columns if name in KNOWN]
        others = [F.col(_quoted(name)) for name in documents.columns if name not in KNOWN]
        packed = documents.select(*known, F.struct(*others or [F.lit(0)]).alias(OTHERS))
        result = operator(packed, *arguments, **options)

        def unpacked(name: str) -> Column:
            return F.col(name) if name in KNOWN else F.col(f"{OTHERS}.{_quoted(name)}").alias(name)
        added = [name for name in result.columns if name not in packed.columns]
        return result.select(*map(unpacked, (n for n in documents.columns if n not in added)), *added)
    return run
