"""Join operators: anti joins with and without SQL NULL semantics, semi joins.

All are equi-joins; Catalyst and adaptive execution choose broadcast or shuffle from the measured sizes,
so no side is broadcast here unless its size is bounded by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi_join(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Rows of ``left`` with at least one match in ``right`` (``IN``/``EXISTS``), each left row once."""
    return left.join(right, on, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: str, null_aware: bool = False) -> DataFrame:
    """Rows of ``left`` with no match in ``right``.

    ``null_aware=False`` is ``NOT EXISTS`` / left-join-and-test-NULL: NULL keys on either side match nothing.
    ``null_aware=True`` is ``on NOT IN (SELECT on FROM right)`` under three-valued logic: a single NULL in
    ``right`` makes the test unknown for every row (empty result), and a left row with a NULL key is dropped.
    The NULL check is a scalar subquery (one number), so nothing of ``right`` is broadcast.
    """
    out = left.join(right.select(on).where(F.col(on).isNotNull()), on, "left_anti")
    if not null_aware:
        return out
    right_nulls = right.select(F.count_if(F.col(on).isNull())).scalar()
    return out.where(F.col(on).isNotNull() & (right_nulls == F.lit(0)))
