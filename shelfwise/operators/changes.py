"""Differences between two versions of a table, repeated rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"


def bag_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that ``new`` holds more or fewer times than ``old``, with that difference as ``change``.

    Both have the same columns; NULLs are equal. One aggregation over both, so equal rows meet already where they are read.
    """
    rows = old.withColumn(CHANGE, F.lit(-1)).unionByName(new.withColumn(CHANGE, F.lit(1)))
    return rows.groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The version that ``changes`` leads to from ``old``, repeated rows included."""
    rows = old.withColumn(CHANGE, F.lit(1).cast("bigint")).unionByName(changes)
    left = rows.groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE))
    return left.where(F.col(CHANGE) > 0).select(*old.columns, F.explode(F.sequence(F.lit(1), CHANGE)).alias(CHANGE)).drop(CHANGE)
