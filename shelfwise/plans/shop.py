"""Shop analytics over orders, products and the out-of-stock feed.

``shop_order`` rows equal in order_id are copies, so distinct orders are a de-duplication on order_id.
Product 1 alone holds a large share of the order lines: every per-product measure is a partial
(map-side) aggregate first, and the joins to ``product`` see one row per product and date at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import count_when, normal_name, whole_days_between
from shelfwise.operators.dedup import dedup_copies
from shelfwise.operators.ranking import arg_max_by_group, top_k_with_ties_per_group
from shelfwise.sources import stock_api
from shelfwise.sources.tables import load_tables


def distinct_orders(shop_order: DataFrame) -> DataFrame:
    return dedup_copies(shop_order, ["order_id"])


def department_daily_quantity(shop_order: DataFrame, product: DataFrame) -> DataFrame:
    """Lines, quantity and distinct clients per order date and department (NULL for unknown products)."""
    per_product = (distinct_orders(shop_order)
                   .groupBy("order_date", "product_id", "client_id")
                   .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity")))
    joined = per_product.join(product.select("product_id", "department_id"), "product_id", "left")
    return joined.groupBy("order_date", "department_id").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("quantity").cast("bigint").alias("quantity"),
        F.count_distinct("client_id").alias("clients"))


DEPARTMENT_DAILY_QUANTITY_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_order)
SELECT o.order_date, p.department_id, count(*) AS lines, CAST(sum(o.quantity) AS BIGINT) AS quantity,
       count(DISTINCT o.client_id) AS clients
FROM o LEFT JOIN product p ON p.product_id = o.product_id GROUP BY 1, 2
"""


def top_products_per_department(shop_order: DataFrame, product: DataFrame, k: int = 5) -> DataFrame:
    """Per department, products with the ``k`` highest ordered quantities, ties kept, with dense rank."""
    per_product = distinct_orders(shop_order).groupBy("product_id").agg(F.sum("quantity").alias("quantity"))
    named = per_product.join(product.select("product_id", "product_name", "department_id"), "product_id", "inner")
    ranked = top_k_with_ties_per_group(named.withColumn("quantity", F.col("quantity").cast("bigint")),
                                       ["department_id"], "quantity", k)
    return ranked.select("department_id", "product_id", "product_name", "quantity", "rank")


TOP_PRODUCTS_PER_DEPARTMENT_SQL = """
WITH q AS (SELECT p.department_id, p.product_id, p.product_name, CAST(sum(o.quantity) AS BIGINT) AS quantity
           FROM (SELECT DISTINCT * FROM shop_order) o JOIN product p ON p.product_id = o.product_id GROUP BY 1, 2, 3),
     r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY department_id ORDER BY quantity DESC) AS INTEGER) AS rank FROM q)
SELECT department_id, product_id, product_name, quantity, rank FROM r WHERE rank <= 5
"""


def late_order_exports(shop_order: DataFrame) -> DataFrame:
    """Per order date: lines, lines exported on or after order_date + 2 days, and the largest delay."""
    o = distinct_orders(shop_order)
    start = F.col("order_date").cast("timestamp_ntz")
    late = F.col("exported_at") >= F.timestamp_add("DAY", F.lit(2), start)
    delay = whole_days_between(start, F.col("exported_at"))
    return o.groupBy("order_date").agg(F.count(F.lit(1)).alias("lines"), count_when(late).alias("late"),
                                       F.max(F.when(late, delay)).alias("max_delay_days"))


LATE_ORDER_EXPORTS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_order),
     d AS (SELECT order_date, exported_at >= CAST(order_date AS TIMESTAMP) + INTERVAL 2 DAY AS late,
                  CAST(floor((epoch_us(exported_at) - epoch_us(CAST(order_date AS TIMESTAMP))) / 86400e6) AS INTEGER) AS delay
           FROM o)
SELECT order_date, count(*) AS lines, count(*) FILTER (WHERE late) AS late, max(CASE WHEN late THEN delay END) AS max_delay_days
FROM d GROUP BY order_date
"""


def client_basket_stats(shop_order: DataFrame) -> DataFrame:
    """Per client: baskets (distinct order dates), lines, items and mean lines per basket."""
    per_basket = (distinct_orders(shop_order).where(F.col("client_id").isNotNull())
                  .groupBy("client_id", "order_date")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("items")))
    return per_basket.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("items").cast("bigint").alias("items")).withColumn("mean_lines", F.col("lines") / F.col("baskets"))


CLIENT_BASKET_STATS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_order WHERE client_id IS NOT NULL)
SELECT client_id, count(DISTINCT order_date) AS baskets, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS items,
       count(*) / count(DISTINCT order_date) AS mean_lines
FROM o GROUP BY client_id
"""


def hot_product_daily_share(shop_order: DataFrame) -> DataFrame:
    """Per order date, the most ordered product (ties to the smallest id) and its share of the quantity."""
    per = (distinct_orders(shop_order).groupBy("order_date", "product_id")
           .agg(F.sum("quantity").cast("bigint").alias("quantity")))
    top = arg_max_by_group(per, ["order_date"], "quantity", ["product_id"])
    totals = per.groupBy("order_date").agg(F.sum("quantity").cast("bigint").alias("total"))
    return (top.join(totals, "order_date", "inner")
            .select("order_date", "product_id", "quantity", "total",
                    (F.col("quantity") / F.col("total")).alias("share")))


HOT_PRODUCT_DAILY_SHARE_SQL = """
WITH q AS (SELECT order_date, product_id, CAST(sum(quantity) AS BIGINT) AS quantity
           FROM (SELECT DISTINCT * FROM shop_order) GROUP BY 1, 2),
     t AS (SELECT order_date, arg_min(product_id, (-quantity, product_id)) AS product_id, max(quantity) AS quantity,
                  CAST(sum(quantity) AS BIGINT) AS total FROM q GROUP BY order_date)
SELECT order_date, product_id, quantity, total, quantity / total AS share FROM t
"""


def product_name_groups(product: DataFrame) -> DataFrame:
    """Normal forms (trimmed, inner blanks collapsed, lower case) held by at least two products."""
    return (product.select("product_id", normal_name("product_name", collapse_inner=True).alias("normal_name"))
            .groupBy("normal_name").agg(F.count(F.lit(1)).alias("products"),
                                        F.min("product_id").alias("min_product_id"))
            .where(F.col("products") >= 2))


PRODUCT_NAME_GROUPS_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(product_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normal_name,
       count(*) AS products, min(product_id) AS min_product_id
FROM product GROUP BY 1 HAVING count(*) >= 2
"""


# ---- out-of-stock feed ---------------------------------------------------------------------------------

def stock_reports(stock_feed: DataFrame) -> DataFrame:
    """Distinct (product_id, batch_date, feed_id) of landed items with a product id."""
    return (stock_api.landed_items(stock_feed).where(F.col("product_id").isNotNull())
            .select("product_id", "batch_date", "feed_id").distinct())


def product_stockout_days(stock_feed: DataFrame, product: DataFrame) -> DataFrame:
    """Per reported product: distinct days and feeds that listed it, first and last day, known in product."""
    per = stock_reports(stock_feed).groupBy("product_id").agg(
        F.count_distinct("batch_date").alias("days"), F.count_distinct("feed_id").alias("feeds"),
        F.min("batch_date").alias("first_day"), F.max("batch_date").alias("last_day"))
    known = product.select("product_id").distinct().withColumn("known", F.lit(True))
    return (per.join(known, "product_id", "left")
            .select("product_id", "days", "feeds", "first_day", "last_day",
                    F.coalesce("known", F.lit(False)).alias("known")))


def orders_during_stockout(shop_order: DataFrame, stock_feed: DataFrame) -> DataFrame:
    """Distinct orders placed for a product on a date some feed reported it out of stock."""
    reports = (stock_reports(stock_feed).groupBy("product_id", "batch_date")
               .agg(F.count_distinct("feed_id").alias("feeds"))
               .withColumnRenamed("batch_date", "order_date"))
    return (distinct_orders(shop_order).select("order_id", "order_date", "product_id", "quantity")
            .join(reports, ["product_id", "order_date"], "inner")
            .select("order_id", "order_date", "product_id", "quantity", "feeds"))


def feed_coverage_gaps(stock_feed: DataFrame) -> DataFrame:
    """Per feed: covered dates, missing dates of the whole date range and the longest run of missing dates.

    Works on covered dates only (a window per feed over at most one row per date), so no calendar rows
    are generated: runs of missing dates are the gaps between consecutive covered dates plus the edges.
    """
    outcomes = stock_api.fetch_outcomes(stock_feed)
    lo = stock_feed.select(F.min("batch_date")).scalar()
    hi = stock_feed.select(F.max("batch_date")).scalar()
    covered = (outcomes.where(F.col("outcome").isin("items", "empty"))
               .select("feed_id", "batch_date").distinct())
    w = Window.partitionBy("feed_id").orderBy("batch_date")
    runs = covered.withColumn("_gap", F.date_diff("batch_date", F.lag("batch_date").over(w)) - 1)
    per_feed = runs.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("covered"), F.max("_gap").alias("_inner"),
        F.min("batch_date").alias("_first"), F.max("batch_date").alias("_last"))
    feeds = stock_feed.select("feed_id").distinct()
    total = F.date_diff(hi, lo) + 1
    out = feeds.join(per_feed, "feed_id", "left")
    covered_n = F.coalesce("covered", F.lit(0)).cast("bigint")
    longest = F.when(F.col("covered").isNull(), total).otherwise(
        F.greatest(F.coalesce("_inner", F.lit(0)), F.date_diff("_first", lo), F.date_diff(hi, "_last")))
    return out.select("feed_id", covered_n.alias("covered"), (total - covered_n).cast("bigint").alias("missing"),
                      longest.cast("bigint").alias("longest_gap"))


# DuckDB statements over the feed: the accepted fetch, then its items
STOCK_ACCEPTED_CTE = """
acc AS (SELECT feed_id, batch_date, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
        FROM stock_feed WHERE status = 200 GROUP BY 1, 2),
accb AS (SELECT a.feed_id, a.batch_date, a.fetch_id, s.body,
                CASE WHEN json_type(s.body) = 'ARRAY' THEN json_array_length(s.body) END AS n
         FROM acc a JOIN stock_feed s ON s.fetch_id = a.fetch_id),
items AS (SELECT feed_id, batch_date, TRY_CAST(e.product_id AS BIGINT) AS product_id, TRY_CAST(e.date AS DATE) AS item_date
          FROM (SELECT feed_id, batch_date,
                       unnest(from_json(body, '[{"product_id": "VARCHAR", "date": "VARCHAR"}]')) AS e
                FROM accb WHERE n IS NOT NULL))
"""

STOCK_FETCH_OUTCOMES_SQL = "WITH " + STOCK_ACCEPTED_CTE + """,
att AS (SELECT feed_id, batch_date, count(*) AS attempts, count(*) FILTER (WHERE status = 401) AS unauthorized
        FROM stock_feed GROUP BY 1, 2)
SELECT t.feed_id, t.batch_date, t.attempts, t.unauthorized, b.fetch_id AS accepted_fetch_id,
       CASE WHEN b.fetch_id IS NULL THEN 'failed' WHEN b.n IS NULL THEN 'error' WHEN b.n = 0 THEN 'empty' ELSE 'items' END AS outcome,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_items
FROM att t LEFT JOIN accb b USING (feed_id, batch_date)
"""

STOCK_ITEMS_SQL = "WITH " + STOCK_ACCEPTED_CTE + "SELECT feed_id, batch_date, product_id, item_date FROM items"

PRODUCT_STOCKOUT_DAYS_SQL = "WITH " + STOCK_ACCEPTED_CTE + """
SELECT i.product_id, count(DISTINCT batch_date) AS days, count(DISTINCT feed_id) AS feeds,
       min(batch_date) AS first_day, max(batch_date) AS last_day,
       i.product_id IN (SELECT product_id FROM product) AS known
FROM items i WHERE i.product_id IS NOT NULL GROUP BY i.product_id
"""

ORDERS_DURING_STOCKOUT_SQL = "WITH " + STOCK_ACCEPTED_CTE + """,
rep AS (SELECT product_id, batch_date, count(DISTINCT feed_id) AS feeds FROM items WHERE product_id IS NOT NULL GROUP BY 1, 2)
SELECT o.order_id, o.order_date, o.product_id, o.quantity, r.feeds
FROM (SELECT DISTINCT * FROM shop_order) o JOIN rep r ON r.product_id = o.product_id AND r.batch_date = o.order_date
"""

FEED_COVERAGE_GAPS_SQL = "WITH " + STOCK_ACCEPTED_CTE + """,
cal AS (SELECT CAST(d AS DATE) AS d FROM range((SELECT min(batch_date) FROM stock_feed),
                                               (SELECT max(batch_date) FROM stock_feed) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
f AS (SELECT DISTINCT feed_id FROM stock_feed),
cov AS (SELECT DISTINCT feed_id, batch_date FROM accb WHERE n IS NOT NULL),
grid AS (SELECT f.feed_id, cal.d, (c.batch_date IS NOT NULL) AS ok FROM f CROSS JOIN cal
         LEFT JOIN cov c ON c.feed_id = f.feed_id AND c.batch_date = cal.d),
runs AS (SELECT feed_id, d, ok, sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (PARTITION BY feed_id ORDER BY d) AS grp FROM grid),
miss AS (SELECT feed_id, grp, count(*) AS len FROM runs WHERE NOT ok GROUP BY 1, 2)
SELECT f.feed_id, CAST((SELECT count(*) FROM grid g WHERE g.feed_id = f.feed_id AND g.ok) AS BIGINT) AS covered,
       CAST((SELECT count(*) FROM grid g WHERE g.feed_id = f.feed_id AND NOT g.ok) AS BIGINT) AS missing,
       CAST(coalesce((SELECT max(len) FROM miss m WHERE m.feed_id = f.feed_id), 0) AS BIGINT) AS longest_gap
FROM f
"""


# ---- jobs ----------------------------------------------------------------------------------------------

def department_daily_quantity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["shop_order", "product"])
    return department_daily_quantity(t["shop_order"], t["product"])


def top_products_per_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["shop_order", "product"])
    return top_products_per_department(t["shop_order"], t["product"])


def late_order_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_order_exports(load_tables(spark, tables_dir, ["shop_order"])["shop_order"])


def client_basket_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_basket_stats(load_tables(spark, tables_dir, ["shop_order"])["shop_order"])


def hot_product_daily_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hot_product_daily_share(load_tables(spark, tables_dir, ["shop_order"])["shop_order"])


def product_name_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_name_groups(load_tables(spark, tables_dir, ["product"])["product"])


def stock_fetch_outcomes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_api.fetch_outcomes(load_tables(spark, tables_dir, ["stock_feed"])["stock_feed"])


def stock_items_as_json_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_api.items_as_json(load_tables(spark, tables_dir, ["stock_feed"])["stock_feed"])


def product_stockout_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["stock_feed", "product"])
    return product_stockout_days(t["stock_feed"], t["product"])


def orders_during_stockout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["shop_order", "stock_feed"])
    return orders_during_stockout(t["shop_order"], t["stock_feed"])


def feed_coverage_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_coverage_gaps(load_tables(spark, tables_dir, ["stock_feed"])["stock_feed"])
