"""Approximate aggregates with mergeable sketches (HyperLogLog++, quantile summaries).

Sketches are built per partition and merged, so a film, staff member or product holding a large share of
the rows never needs its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.dedup import dedup
from shelfwise.sources.tables import load_tables

# Relative standard deviation of the distinct-count sketch: 1% keeps nearly every estimate within 5%.
RENTERS_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_renters_per_film(rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per film: estimated distinct renting patrons and the exact number of rental rows."""
    copies = inventory.where(F.col("film_id").isNotNull()).select("inventory_id", "film_id")
    return (rental.select("inventory_id", "customer_id").join(copies, "inventory_id", "inner")
            .groupBy("film_id").agg(F.approx_count_distinct("customer_id", RENTERS_RSD).alias("renters"),
                                    F.count(F.lit(1)).alias("rentals")))


RENTERS_PER_FILM_EXACT_SQL = """
SELECT i.film_id, count(DISTINCT r.customer_id) AS renters, count(*) AS rentals
FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id WHERE i.film_id IS NOT NULL GROUP BY i.film_id
"""


def approx_payment_quantiles(payment: DataFrame) -> DataFrame:
    """Per staff member: payments and approximate 50th, 90th and 99th percentile amounts."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = dedup(payment).groupBy("staff_id").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q"))
    return out.select("staff_id", "payments", *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                                                 for i, n in enumerate(["p50", "p90", "p99"])])


HEAVY_SHARE = 0.01


def approx_heavy_products(shop_order: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Products on at least ``share`` of all order lines, with their line counts.

    Counts are combined map-side per product, which is exact and cheaper than a sketch at any scale
    (one row per product survives the shuffle); the total is a scalar subquery.
    """
    per = shop_order.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    n = shop_order.select(F.count(F.lit(1))).scalar()
    return per.where(F.col("lines") >= F.lit(share) * n)


HEAVY_PRODUCTS_SQL = """
SELECT product_id, count(*) AS lines FROM shop_order GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM shop_order)
"""


def approx_renters_per_film_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["rental", "inventory"])
    return approx_renters_per_film(t["rental"], t["inventory"])


def approx_payment_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_payment_quantiles(load_tables(spark, tables_dir, ["payment"])["payment"])


def approx_heavy_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_heavy_products(load_tables(spark, tables_dir, ["shop_order"])["shop_order"])
