"""Pairs of rows whose spans of time overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIN_DAYS = 7


def overlapping_pairs(df: DataFrame, key: str, row_id: str, start: str, end: str, bin_days: int = BIN_DAYS) -> DataFrame:
    """Each pair of rows of one ``key`` that share a moment, once: key, first_id, second_id, shared_from, shared_to.

    A span holds its start but not its end; without an end it never stops; one that ends by its start is none. The first
    of a pair starts earlier (ties: smaller id). Time is cut into bins: a row that starts later looks for the others only
    in the bin of its start, which is the first bin that both spans share. So no pair is found twice, and the rows of a
    hot key are spread over as many tasks as it has bins.
    """
    def bin_of(time: str) -> F.Column:
        return F.floor(F.datediff(F.col(time).cast("date"), F.lit("1970-01-01").cast("date")) / bin_days)

    spans = df.where(F.col(key).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start)))).select(
        F.col(key).alias("key"), F.col(row_id).alias("id"), F.col(start).alias("start"), F.col(end).alias("end"))
    last_bin = spans.select(F.max(bin_of("start"))).scalar()  # nothing starts after it
    bins = F.sequence(bin_of("start"), F.least(F.coalesce(bin_of("end"), last_bin), last_bin))
    first = spans.select("*", F.explode(bins).alias("bin")).alias("a")
    second = spans.withColumn("bin", bin_of("start")).alias("b")
    earlier = F.struct("a.start", "a.id") < F.struct("b.start", "b.id")
    pairs = first.join(second, (F.col("a.key") == F.col("b.key")) & (F.col("a.bin") == F.col("b.bin")) & earlier
                       & (F.col("a.end").isNull() | (F.col("a.end") > F.col("b.start"))))
    return pairs.select(F.col("a.key").alias(key), F.col("a.id").alias("first_id"), F.col("b.id").alias("second_id"),
                        F.col("b.start").alias("shared_from"), F.least("a.end", "b.end").alias("shared_to"))
