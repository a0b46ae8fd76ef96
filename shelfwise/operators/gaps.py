"""Gaps between consecutive events per key, safe for keys that hold a large share of all rows.

A plain ``lag`` over ``partitionBy(key)`` sends every event of a key to one task. Here the events of a key
are first split by day: gaps inside a (key, day) slice come from a window over that slice only, and the
gap across slice borders comes from a second window over per-slice summaries (at most one row per key and
day). A hot key is thus spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.dates import days_between


def event_gaps(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Per ``key``: ``n`` events, ``first``/``last`` time and ``max_gap_days``, ``sum_gap_days``.

    ``df`` holds one row per event. Gaps are in days as fractions (seconds / 86400); equal times give 0.
    ``max_gap_days`` is NULL for keys with a single event.
    """
    sliced = df.select(key, ts).withColumn("_slice", F.col(ts).cast("date"))
    w_in = Window.partitionBy(key, "_slice").orderBy(ts)
    inner = sliced.withColumn("_gap", days_between(F.lag(ts).over(w_in), F.col(ts)))
    slices = inner.groupBy(key, "_slice").agg(
        F.count(F.lit(1)).alias("_n"), F.min(ts).alias("_first"), F.max(ts).alias("_last"),
        F.max("_gap").alias("_inner_max"))
    w_sl = Window.partitionBy(key).orderBy("_slice")
    border = slices.withColumn("_border", days_between(F.lag("_last").over(w_sl), F.col("_first")))
    return border.groupBy(key).agg(
        F.sum("_n").alias("n"),
        F.min("_first").alias("first"),
        F.max("_last").alias("last"),
        F.greatest(F.max("_inner_max"), F.max("_border")).alias("max_gap_days"),
    ).withColumn("sum_gap_days", days_between(F.col("first"), F.col("last")))
