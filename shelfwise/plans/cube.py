"""Revenue and paying patrons by store, genre and month, with every subtotal."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import month_start
from shelfwise.plans.rental import distinct_payments, distinct_rentals
from shelfwise.sources.tables import load_tables


def rental_revenue_cube(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_category: DataFrame) -> DataFrame:
    """One row for each store, genre and month, each pair or one of them, and all together.

    ``by_store``, ``by_genre`` and ``by_month`` say what a row is split by; where nothing is known, NULL is a value of its
    own. A payment for a film of two genres counts for both, but once where genres aren't split, so each payment is taken
    along once for its film and once for each genre. Patrons are counted exactly: the ids of a cell are bits of a few
    bitmaps, and a subtotal's bitmaps are those of its cells put together, so no payment is read again for it.
    """
    genres = film_category.groupBy("film_id").agg(F.collect_set("category_id").alias("genres"))
    films = inventory.select("inventory_id", "store_id", "film_id").join(genres, "film_id", "left").drop("film_id")
    paid = (distinct_payments(payment).select("rental_id", "customer_id", "amount", month_start("payment_date").alias("month"))
            .join(distinct_rentals(rental).select("rental_id", "inventory_id"), "rental_id", "left")
            .join(films, "inventory_id", "left"))
    unsplit = F.array(F.struct(F.lit(False).alias("by_genre"), F.lit(None).cast("bigint").alias("category_id")))
    split = F.transform(F.coalesce("genres", F.array(F.lit(None).cast("bigint"))),
                        lambda genre: F.struct(F.lit(True).alias("by_genre"), genre.alias("category_id")))
    cells = (paid.select("store_id", "month", "amount", "customer_id", F.inline(F.concat(unsplit, split)))
             .groupBy("by_genre", "store_id", "category_id", "month", F.bitmap_bucket_number("customer_id").alias("ids"))
             .agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("payments"),
                  F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("patrons")))
    always = ["by_genre", "category_id", "ids"]
    sets = [always + [name for name, kept in zip(["store_id", "month"], keep, strict=True) if kept]
            for keep in product([True, False], repeat=2)]
    sums = (cells.groupingSets(sets, *always, "store_id", "month")
            .agg((F.grouping("store_id") == 0).alias("by_store"), (F.grouping("month") == 0).alias("by_month"),
                 F.sum("revenue").alias("revenue"), F.sum("payments").alias("payments"),
                 F.bitmap_count(F.bitmap_or_agg("patrons")).alias("patrons")))
    keys = ["by_store", "by_genre", "by_month", "store_id", "category_id", "month"]
    return sums.groupBy(*keys).agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("payments").alias("payments"),
                                   F.sum("patrons").alias("patrons"))


RENTAL_REVENUE_CUBE_SQL = """
WITH p AS (SELECT DISTINCT p.payment_id, p.customer_id, p.amount, i.store_id, i.film_id,
                  CAST(date_trunc('month', p.payment_date) AS DATE) AS month
           FROM payment p LEFT JOIN rental r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id),
     g AS (SELECT p.*, c.category_id FROM p LEFT JOIN (SELECT DISTINCT film_id, category_id FROM film_category) c
                                            ON c.film_id = p.film_id)
SELECT grouping(store_id) = 0 AS by_store, false AS by_genre, grouping(month) = 0 AS by_month, store_id,
       CAST(NULL AS BIGINT) AS category_id, month, CAST(sum(amount) AS DECIMAL(20,2)) AS revenue, count(*) AS payments,
       count(DISTINCT customer_id) AS patrons
FROM p GROUP BY GROUPING SETS ((store_id, month), (store_id), (month), ()) HAVING count(*) > 0
UNION ALL
SELECT grouping(store_id) = 0, true, grouping(month) = 0, store_id, category_id, month, CAST(sum(amount) AS DECIMAL(20,2)), count(*),
       count(DISTINCT customer_id)
FROM g GROUP BY GROUPING SETS ((store_id, category_id, month), (store_id, category_id), (category_id, month), (category_id))
"""


def rental_revenue_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["payment", "rental", "inventory", "film_category"])
    return rental_revenue_cube(t["payment"], t["rental"], t["inventory"], t["film_category"])
