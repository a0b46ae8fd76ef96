"""Top-N, arg-max and top-k-with-ties operators.

Global rankings never put all rows in one task: top-N is a heap per partition (TakeOrderedAndProject),
arg-max is a mergeable aggregate, and top-k with ties first finds the k largest distinct values (at most k
rows, so broadcasting them is bounded) and semi-joins them back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows by ``order`` (put a unique key last in ``order`` to make ties deterministic)."""
    return df.orderBy(*order).limit(n)


def arg_max_by_group(df: DataFrame, group: Sequence[str], value: str, tiebreak: Sequence[str],
                     carry: Sequence[str] = ()) -> DataFrame:
    """Per group, the row with the largest ``value``; ties go to the smallest ``tiebreak`` columns.

    One mergeable aggregate (``min_by`` over an ordering struct) with map-side partial aggregation, so a
    hot group is reduced before the shuffle. Rows with NULL ``value`` lose to any non-NULL one.
    """
    order_key = F.struct(F.col(value).isNull().alias("_null"), F.negative(F.col(value)).alias("_neg"),
                         *[F.col(c).alias(f"_t{i}") for i, c in enumerate(tiebreak)])
    cols = [value, *tiebreak, *carry]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), order_key)
    out = df.groupBy(*group).agg(best.alias("_best"))
    return out.select(*group, *[F.col("_best")[c].alias(c) for c in cols])


def arg_max(df: DataFrame, value: str, tiebreak: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """The single row with the largest ``value`` (ties to the smallest ``tiebreak``); no row if empty."""
    order = [F.col(value).desc_nulls_last(), *[F.col(c).asc() for c in tiebreak]]
    return df.select(value, *tiebreak, *carry).orderBy(*order).limit(1)


def top_k_values(df: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` largest distinct non-NULL values of ``value`` with their dense rank (at most ``k`` rows)."""
    vals = df.select(value).where(F.col(value).isNotNull()).distinct().orderBy(F.col(value).desc()).limit(k)
    # the window runs over at most k rows
    return vals.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def top_k_with_ties(df: DataFrame, value: str, k: int, with_rank: bool = True) -> DataFrame:
    """All rows whose ``value`` is among the ``k`` largest distinct values (ties kept, dense ranking).

    ``with_rank=True`` adds ``rank`` (1 = largest). The k values are joined back with a broadcast of at
    most k rows, so no global window over all rows is needed.
    """
    vals = top_k_values(df, value, k)
    if with_rank:
        return df.join(F.broadcast(vals), value, "inner")
    return df.join(F.broadcast(vals.select(value)), value, "left_semi")


def top_k_with_ties_per_group(df: DataFrame, group: Sequence[str], value: str, k: int) -> DataFrame:
    """Per group, rows whose ``value`` has dense rank <= ``k`` (descending), with ``rank``.

    The rank filter sits right on the window so Spark plans a WindowGroupLimit that trims each partition
    before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return df.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= k)
