"""Validation of rental records: late arrivals and broken references, split into clean and quarantined rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import count_when, month_start, whole_days_between
from shelfwise.operators.dedup import dedup, dedup_copies
from shelfwise.operators.versions import replace_table
from shelfwise.operators.writes import overwrite_partitions, write_snapshot
from shelfwise.session import lasting_dir, run_dir
from shelfwise.sources.tables import TABLES, load_tables

LATE_AFTER_DAYS = 30


def is_late(days: int = LATE_AFTER_DAYS) -> Column:
    """last_update more than ``days`` days after the reference time."""
    return F.col("last_update") > F.timestamp_add("DAY", F.lit(days), F.coalesce("return_date", "rental_date"))


def late_rental_rows(rental: DataFrame) -> DataFrame:
    """Distinct rentals with month, late flag and delay in whole days."""
    return (dedup_copies(rental, ["rental_id"])
            .withColumn("month", month_start("rental_date"))
            .withColumn("late", is_late())
            .withColumn("delay_days", whole_days_between(F.coalesce("return_date", "rental_date"), "last_update")))


def late_rental_arrivals(rental: DataFrame) -> DataFrame:
    """Per rental month: distinct rentals, late ones and the largest delay among the late ones."""
    rows = late_rental_rows(rental)
    return rows.groupBy("month").agg(F.count(F.lit(1)).alias("rentals"), count_when(F.col("late")).alias("late"),
                                     F.max(F.when(F.col("late"), F.col("delay_days"))).alias("max_delay_days"))


LATE_RENTAL_ARRIVALS_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental),
     d AS (SELECT CAST(date_trunc('month', rental_date) AS DATE) AS month,
                  last_update > coalesce(return_date, rental_date) + INTERVAL 30 DAY AS late,
                  CAST(floor((epoch_us(last_update) - epoch_us(coalesce(return_date, rental_date))) / 86400e6) AS INTEGER) AS delay
           FROM r)
SELECT month, count(*) AS rentals, count(*) FILTER (WHERE late) AS late, max(CASE WHEN late THEN delay END) AS max_delay_days
FROM d GROUP BY month
"""


def validate_rentals(rental: DataFrame, inventory: DataFrame, patron: DataFrame) -> DataFrame:
    """Distinct rental rows with ``reason`` (first failing rule) and ``valid``.

    Rules in order: 'no_inventory' (NULL or unknown inventory_id), 'unknown_patron', 'returned_before_rented'.
    """
    inv = inventory.select("inventory_id").distinct().withColumn("_inv", F.lit(True))
    pat = patron.select("customer_id").distinct().withColumn("_pat", F.lit(True))
    rows = dedup(rental).join(inv, "inventory_id", "left").join(pat, "customer_id", "left")
    reason = (F.when(F.col("_inv").isNull(), "no_inventory")
              .when(F.col("_pat").isNull(), "unknown_patron")
              .when(F.col("return_date") < F.col("rental_date"), "returned_before_rented"))
    cols = TABLES["rental"].columns
    return rows.select(*cols, reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


RENTAL_VALIDATION_QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental)
SELECT r.rental_id,
       CASE WHEN i.inventory_id IS NULL THEN 'no_inventory' WHEN p.customer_id IS NULL THEN 'unknown_patron'
            WHEN r.return_date < r.rental_date THEN 'returned_before_rented' END IS NULL AS valid,
       CASE WHEN i.inventory_id IS NULL THEN 'no_inventory' WHEN p.customer_id IS NULL THEN 'unknown_patron'
            WHEN r.return_date < r.rental_date THEN 'returned_before_rented' END AS reason
FROM r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id LEFT JOIN patron p ON p.customer_id = r.customer_id
"""


def late_rental_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary per month; the late rows go to a quarantine partitioned by rental month."""
    rental = load_tables(spark, tables_dir, ["rental"])["rental"]
    root = run_dir(spark, "quality")
    rows = late_rental_rows(rental)
    overwrite_partitions(rows.where("late").drop("late"), root + "/quarantine/late_rentals", ["month"])
    return late_rental_arrivals(rental)


def rental_validation_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows to the silver rental table, invalid rows with their reason to a quarantine table."""
    t = load_tables(spark, tables_dir, ["rental", "inventory", "patron"])
    path = run_dir(spark, "quality") + "/checked"
    write_snapshot(validate_rentals(t["rental"], t["inventory"], t["patron"]), path)  # one evaluation feeds both tables
    checked = spark.read.parquet(path)
    root = lasting_dir(spark, tables_dir)
    good = spark.read.parquet(replace_table(checked.where("valid").select(*TABLES["rental"].columns), root + "/silver/rental"))
    bad = spark.read.parquet(replace_table(checked.where("NOT valid").drop("valid"), root + "/quarantine/rental"))
    return (good.select("rental_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reason"))
            .unionByName(bad.select("rental_id", F.lit(False).alias("valid"), "reason")))
