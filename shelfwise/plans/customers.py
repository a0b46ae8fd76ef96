"""People known to the rental store, the shop or both, and what they buy together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import normal_name
from shelfwise.plans.rental import distinct_payments
from shelfwise.plans.shop import distinct_orders
from shelfwise.sources.tables import load_tables


def customer_directory(patron: DataFrame, client: DataFrame, payment: DataFrame, shop_order: DataFrame) -> DataFrame:
    """One row per email address of patrons and clients, ignoring case and blanks around it.

    ``patrons`` and ``clients`` count the rows that hold it, ``paid`` and ``items`` add up what these people paid
    for rentals and ordered in the shop. People without an address are left out.
    """
    paid = distinct_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    items = distinct_orders(shop_order).groupBy("client_id").agg(F.sum("quantity").alias("items"))

    def known(people: DataFrame, key: str) -> DataFrame:
        return (people.select(normal_name("email").alias("email"), key).where("email != ''")
                .groupBy("email", key).agg(F.count(F.lit(1)).alias("held")))

    patrons = known(patron, "customer_id").join(paid, "customer_id", "left").select(
        "email", F.col("held").alias("patrons"), F.lit(0).alias("clients"), "paid", F.lit(0).alias("items"))
    clients = known(client, "client_id").join(items, "client_id", "left").select(
        "email", F.lit(0).alias("patrons"), F.col("held").alias("clients"), F.lit(Decimal("0.00")).alias("paid"), "items")
    return patrons.unionByName(clients).groupBy("email").agg(
        F.sum("patrons").alias("patrons"), F.sum("clients").alias("clients"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(20,2)").alias("paid"),
        F.coalesce(F.sum("items"), F.lit(0)).cast("bigint").alias("items"))


CUSTOMER_DIRECTORY_SQL = r"""
WITH p AS (SELECT customer_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM patron),
     c AS (SELECT client_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM client),
     e AS (SELECT email FROM p WHERE email != '' UNION SELECT email FROM c WHERE email != ''),
     pp AS (SELECT email, sum(amount) AS paid
            FROM (SELECT DISTINCT email, customer_id FROM p) JOIN (SELECT DISTINCT * FROM payment) USING (customer_id)
            GROUP BY email),
     ci AS (SELECT email, sum(quantity) AS items
            FROM (SELECT DISTINCT email, client_id FROM c) JOIN (SELECT DISTINCT * FROM shop_order) USING (client_id)
            GROUP BY email)
SELECT e.email, (SELECT count(*) FROM p WHERE p.email = e.email) AS patrons,
       (SELECT count(*) FROM c WHERE c.email = e.email) AS clients,
       CAST(coalesce(pp.paid, 0) AS DECIMAL(20,2)) AS paid, CAST(coalesce(ci.items, 0) AS BIGINT) AS items
FROM e LEFT JOIN pp ON pp.email = e.email LEFT JOIN ci ON ci.email = e.email
"""


def products_ordered_together(shop_order: DataFrame, least_share: Decimal = Decimal("0.01")) -> DataFrame:
    """Pairs of products that at least ``least_share`` of all clients have both ordered, ever.

    ``lift`` says how many times more clients have both than if the two were ordered independently. A pair can only
    reach the share if each of its products does. There are few of those (at most the mean number of products a
    client has, divided by the share), so a client's list of them stays short however much the client orders.
    """
    has = (distinct_orders(shop_order).where("client_id IS NOT NULL")
           .select("client_id", "product_id").distinct().checkpoint())
    n = has.select(F.count_distinct("client_id")).first()[0]
    enough = F.col("clients") >= F.lit(least_share * n)
    common = has.groupBy("product_id").agg(F.count(F.lit(1)).alias("clients")).where(enough).checkpoint()
    lists = (has.join(common.select("product_id"), "product_id", "left_semi")
             .groupBy("client_id").agg(F.sort_array(F.collect_list("product_id")).alias("products")))
    pairs = (lists.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products")))
                     .alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("clients")).where(enough))
    a = common.select(F.col("product_id").alias("product_a"), F.col("clients").cast("double").alias("a"))
    b = common.select(F.col("product_id").alias("product_b"), F.col("clients").cast("double").alias("b"))
    return pairs.join(a, "product_a").join(b, "product_b").select(
        "product_a", "product_b", "clients", (F.col("clients") / F.lit(n)).alias("support"),
        (F.col("clients") * F.lit(float(n)) / (F.col("a") * F.col("b"))).alias("lift"))


PRODUCTS_ORDERED_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT client_id, product_id FROM shop_order WHERE client_id IS NOT NULL),
     n AS (SELECT count(DISTINCT client_id) AS n FROM h),
     c AS (SELECT product_id, count(*) AS k FROM h GROUP BY 1),
     p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS clients
           FROM h x JOIN h y ON x.client_id = y.client_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, clients, clients / n AS support, clients * n / (a.k * b.k) AS lift
FROM p, n, c a, c b WHERE a.product_id = product_a AND b.product_id = product_b AND clients * 100 >= n
"""


def customer_directory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["patron", "client", "payment", "shop_order"])
    return customer_directory(t["patron"], t["client"], t["payment"], t["shop_order"])


def products_ordered_together_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_ordered_together(load_tables(spark, tables_dir, ["shop_order"])["shop_order"])
