"""Comparison helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(left: Column, right: Column) -> Column:
    """NULL-safe inequality: a change to or from NULL counts as a change."""
    return ~left.eqNullSafe(right)


def greatest_first(*names: str) -> list[Column]:
    """Sort order that puts the greatest value first, NULL lowest, per column."""
    return [F.col(name).desc_nulls_last() for name in names]
