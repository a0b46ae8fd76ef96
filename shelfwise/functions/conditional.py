"""Conditional aggregates: ``sum(CASE WHEN cond THEN x ELSE 0 END)`` in Column form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_when(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; NULL conditions count as false. Never NULL on a group."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def sum_when(cond: Column, measure: Column) -> Column:
    """Sum of ``measure`` over rows where ``cond`` is true; NULL measures add nothing."""
    return F.sum(F.when(cond, F.coalesce(measure, F.lit(0))).otherwise(F.lit(0)))
