"""Tables at a lasting place for other teams: the rental fact table, and the shop's tables day by day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.versions import replace_table
from shelfwise.plans.layers import DEFAULT_BATCH_DATE, copy_to_bronze, read_bronze_copy, refine_bronze_date
from shelfwise.plans.rental import distinct_payments, distinct_rentals
from shelfwise.plans.shop import STOCK_ACCEPTED_CTE, distinct_orders, stock_reports
from shelfwise.session import lasting_dir
from shelfwise.sources.tables import load_tables

SHOP_DATABASE = ("shop_order", "product", "client", "aisle", "department")


def rental_facts(rental: DataFrame, inventory: DataFrame, film: DataFrame, patron: DataFrame,
                 payment: DataFrame) -> DataFrame:
    """One wide row per rental: its film, store, patron's city, and the number and sum of its payments.

    No rental is dropped; where a key is NULL or unknown, the columns it leads to are NULL.
    """
    paid = (distinct_payments(payment).where("rental_id IS NOT NULL").groupBy("rental_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("paid")))
    copies = inventory.select("inventory_id", "store_id", "film_id").join(
        film.select("film_id", "title"), "film_id", "left")
    return (distinct_rentals(rental).join(paid, "rental_id", "left").join(copies, "inventory_id", "left")
            .join(patron.select("customer_id", "city_id", "city"), "customer_id", "left")
            .select("rental_id", "rental_date", "return_date", "customer_id", "city_id", "city", "inventory_id",
                    "store_id", "film_id", "title", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid")))


RENTAL_FACTS_SQL = """
WITH p AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY 1)
SELECT r.rental_id, r.rental_date, r.return_date, r.customer_id, c.city_id, c.city, r.inventory_id, i.store_id, i.film_id,
       f.title, coalesce(p.payments, 0) AS payments, CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid
FROM (SELECT DISTINCT * FROM rental) r LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
     LEFT JOIN film f ON f.film_id = i.film_id LEFT JOIN patron c ON c.customer_id = r.customer_id
     LEFT JOIN p ON p.rental_id = r.rental_id
"""


def rental_fact_table_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the rental facts as the current gold table below ``root`` and read it back."""
    t = load_tables(spark, tables_dir, ["rental", "inventory", "film", "patron", "payment"])
    facts = rental_facts(t["rental"], t["inventory"], t["film"], t["patron"], t["payment"])
    return spark.read.parquet(replace_table(facts, f"{root or lasting_dir(spark, tables_dir)}/gold/rental_fact"))


def order_facts(shop_order: DataFrame, client: DataFrame, product: DataFrame, aisle: DataFrame, department: DataFrame,
                stock_feed: DataFrame) -> DataFrame:
    """One wide row per order: its client, product, aisle and department, and how many feeds lacked the product that day.

    No order is dropped; where a key is NULL or unknown, the columns it leads to are NULL.
    """
    out = (stock_reports(stock_feed).groupBy("product_id", F.col("batch_date").alias("order_date"))
           .agg(F.count(F.lit(1)).alias("feeds_out")))
    products = (product.select("product_id", "product_name", "aisle_id", "department_id")
                .join(aisle.select("aisle_id", "aisle"), "aisle_id", "left")
                .join(department.select("department_id", "department"), "department_id", "left"))
    return (distinct_orders(shop_order).join(products, "product_id", "left").join(out, ["product_id", "order_date"], "left")
            .join(client.select("client_id", "full_name"), "client_id", "left")
            .select("order_id", "order_date", "client_id", "full_name", "product_id", "product_name", "aisle_id", "aisle",
                    "department_id", "department", "quantity", F.coalesce("feeds_out", F.lit(0)).cast("bigint").alias("feeds_out")))


ORDER_FACTS_SQL = "WITH " + STOCK_ACCEPTED_CTE + """,
s AS (SELECT product_id, batch_date, count(DISTINCT feed_id) AS feeds_out FROM items WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT o.order_id, o.order_date, o.client_id, c.full_name, o.product_id, p.product_name, p.aisle_id, a.aisle, p.department_id,
       d.department, o.quantity, coalesce(s.feeds_out, 0) AS feeds_out
FROM (SELECT DISTINCT * FROM shop_order) o LEFT JOIN client c ON c.client_id = o.client_id
     LEFT JOIN product p ON p.product_id = o.product_id LEFT JOIN aisle a ON a.aisle_id = p.aisle_id
     LEFT JOIN department d ON d.department_id = p.department_id
     LEFT JOIN s ON s.product_id = o.product_id AND s.batch_date = o.order_date
"""


def order_fact_table_job(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write the order facts as the current gold table below ``root`` and read it back."""
    t = load_tables(spark, tables_dir, [*SHOP_DATABASE, "stock_feed"])
    facts = order_facts(t["shop_order"], t["client"], t["product"], t["aisle"], t["department"], t["stock_feed"])
    return spark.read.parquet(replace_table(facts, f"{root or lasting_dir(spark, tables_dir)}/gold/order_fact"))


def shop_tables_to_silver(spark: SparkSession, tables: dict[str, DataFrame], batch_date, root: str) -> DataFrame:
    """Copy each table whole to the batch date's bronze, refine that copy to silver, and count the rows of both.

    Bronze is CSV with a header row at ``<root>/bronze/<table>/dt=<date>``, silver each distinct row once as Parquet at
    ``<root>/silver/<table>``; ``operators.versions`` finds the current folder of either.
    """
    counts = []
    for name, table in tables.items():
        copy_to_bronze(table, root, name, batch_date)
        copy = read_bronze_copy(spark, root, name, batch_date)
        silver = refine_bronze_date(spark, root, name, batch_date)
        counts.append(copy.agg(F.count(F.lit(1)).alias("bronze_rows"))
                      .select(F.lit(name).alias("table_name"), "bronze_rows",
                              silver.select(F.count(F.lit(1))).scalar().alias("silver_rows")))
    return reduce(DataFrame.unionByName, counts)


SHOP_TABLES_TO_SILVER_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS bronze_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS silver_rows" for name in SHOP_DATABASE)


def shop_tables_to_silver_job(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE,
                              root: str | None = None) -> DataFrame:
    tables = load_tables(spark, tables_dir, SHOP_DATABASE)
    return shop_tables_to_silver(spark, tables, batch_date, root or lasting_dir(spark, tables_dir))
