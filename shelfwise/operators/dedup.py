"""Row de-duplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedup(df: DataFrame) -> DataFrame:
    """Each distinct row once; NULLs compare equal. A two-phase hash aggregate on all columns."""
    return df.dropDuplicates()


def dedup_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per ``key`` for tables whose rows equal in ``key`` are exact copies.

    Same result as :func:`dedup` on such tables, but the shuffle key is only ``key``.
    """
    return df.dropDuplicates(list(key))


def union_branches(*dfs: DataFrame, distinct: bool = False) -> DataFrame:
    """``UNION ALL`` by column name; ``distinct=True`` gives SQL ``UNION``."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out.distinct() if distinct else out
