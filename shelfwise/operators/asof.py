"""As-of join: each event with the latest state of its key at that time, safe for keys that hold many of the rows.

Events and states are put in one order of time, and the last state seen is carried forward: first inside each day of a
key, then, over one row a day, from day to day. So a hot key is spread over as many tasks as it has days, and no event is
compared with more than the state it gets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str,
                  carry: Sequence[str]) -> DataFrame:
    """``events`` with the columns ``carry`` of the latest of ``states`` of the same ``key`` at or before their time.

    Among states of one time the one with the largest ``carry`` wins. Without such a state, or with a NULL key or time,
    the columns are NULL.
    """
    state = F.struct(*carry)
    rows = events.select(F.col(key).alias("_key"), F.col(event_time).alias("_at"), F.lit(1).alias("_side"),
                         F.lit(None).cast(states.select(state.alias("s")).schema["s"].dataType).alias("_state"),
                         F.struct(*events.columns).alias("_event"))
    known = states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(state_time).alias("_at"), F.lit(0).alias("_side"), state.alias("_state"),
        F.lit(None).cast(rows.schema["_event"].dataType).alias("_event"))
    line = rows.unionByName(known).withColumn("_day", F.col("_at").cast("date"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", "_side", "_state").rowsBetween(Window.unboundedPreceding, 0)
    same_day = line.withColumn("_state", F.last("_state", ignorenulls=True).over(so_far)).where("_event IS NOT NULL")
    earlier = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last_of_day = F.max(F.when(F.col("_state").isNotNull(), F.struct("_at", "_state")))
    days = (line.groupBy("_key", "_day").agg(last_of_day.alias("_last"))
            .select("_key", "_day", F.last("_last._state", ignorenulls=True).over(earlier).alias("_before")))
    found = same_day.join(days, ["_key", "_day"], "left").withColumn("_state", F.coalesce("_state", "_before"))
    return found.select("_event.*", *[F.col("_state")[name].alias(name) for name in carry])
