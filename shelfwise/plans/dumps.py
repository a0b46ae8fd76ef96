"""Daily full dumps of the rental table, and what changed between two of them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.changes import bag_changes
from shelfwise.operators.versions import replace_table
from shelfwise.plans.layers import as_date
from shelfwise.session import lasting_dir
from shelfwise.sources.tables import read_table


def rental_dump(rental: DataFrame, day) -> DataFrame:
    """The rental table as it was known when ``day`` ended: later rentals are missing, later returns are open."""
    end = F.lit(as_date(day) + dt.timedelta(days=1)).cast("timestamp_ntz")
    returned = F.when(F.col("return_date") < end, F.col("return_date")).alias("return_date")
    return rental.where(F.col("rental_date") < end).select("rental_id", "rental_date", "inventory_id", "customer_id", returned, "staff_id")


def rental_dump_changes(rental: DataFrame, day: dt.date, next_day: dt.date, root: str) -> DataFrame:
    """Store the dumps of both days below ``root`` and return the rows that one holds more often than the other."""
    dumps = [rental.sparkSession.read.parquet(replace_table(rental_dump(rental, d), f"{root}/dumps/rental/dt={d}"))
             for d in (as_date(day), as_date(next_day))]
    return bag_changes(*dumps)


RENTAL_DUMP_CHANGES_SQL = """
WITH e AS (SELECT CAST(CAST(max(rental_date) AS DATE) AS TIMESTAMP) AS old, CAST(CAST(max(rental_date) AS DATE) + 1 AS TIMESTAMP) AS new
           FROM rental),
     d AS (SELECT rental_id, rental_date, inventory_id, customer_id, CASE WHEN return_date < old THEN return_date END AS return_date,
                  staff_id, -1 AS n FROM rental, e WHERE rental_date < old
           UNION ALL
           SELECT rental_id, rental_date, inventory_id, customer_id, CASE WHEN return_date < new THEN return_date END, staff_id, 1
           FROM rental, e WHERE rental_date < new)
SELECT rental_id, rental_date, inventory_id, customer_id, return_date, staff_id, CAST(sum(n) AS BIGINT) AS change
FROM d GROUP BY ALL HAVING sum(n) <> 0
"""


def rental_dump_changes_job(spark: SparkSession, tables_dir: str, day=None, next_day=None) -> DataFrame:
    """Changes from ``day`` to ``next_day``; by default the day of the latest rental and the one before."""
    rental = read_table(spark, tables_dir, "rental")
    if next_day is None:
        next_day = rental.select(F.max("rental_date").cast("date")).first()[0]
        if next_day is None:
            return bag_changes(rental.drop("last_update"), rental.drop("last_update"))
    if day is None:
        day = as_date(next_day) - dt.timedelta(days=1)
    return rental_dump_changes(rental, day, next_day, lasting_dir(spark, tables_dir))
