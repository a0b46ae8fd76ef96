"""When things are not there: copies of films that are all out, and products that stay out of stock."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.plans.rental import distinct_rentals
from shelfwise.plans.shop import STOCK_ACCEPTED_CTE, distinct_orders, stock_reports
from shelfwise.sources import stock_api
from shelfwise.sources.tables import load_tables


def film_peak_demand(film: DataFrame, inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per film with copies: its copies, the most rentals out at one moment and the first such moment.

    A rental is out from its start until just before its return. Starts add one and returns take one away; the
    running sums are built per film and day, then carried from day to day, so a film that is rented very often is
    spread over as many tasks as it has days.
    """
    out = (distinct_rentals(rental).where("return_date IS NULL OR return_date > rental_date")
           .join(inventory.select("inventory_id", "film_id"), "inventory_id"))
    change = F.explode(F.array(F.struct(F.col("rental_date").alias("at"), F.lit(1).alias("change")),
                               F.struct(F.col("return_date").alias("at"), F.lit(-1).alias("change")))).alias("e")
    moments = (out.select("film_id", change).where("e.at IS NOT NULL")
               .groupBy("film_id", F.col("e.at").alias("at")).agg(F.sum("e.change").alias("change"))
               .withColumn("day", F.col("at").cast("date")))
    in_day = Window.partitionBy("film_id", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    days = (moments.withColumn("level", F.sum("change").over(in_day)).groupBy("film_id", "day")
            .agg(F.sum("change").alias("change"), F.min(F.struct(-F.col("level"), "at")).alias("top")))
    before = Window.partitionBy("film_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("change").over(before), F.lit(0))
    peaks = (days.select("film_id", F.struct((F.col("top.col1") - start).alias("level"), F.col("top.at")).alias("top"))
             .groupBy("film_id").agg(F.min("top").alias("top")))
    copies = inventory.groupBy("film_id").agg(F.count(F.lit(1)).alias("copies"))
    return film.select("film_id").join(copies, "film_id").join(peaks, "film_id", "left").select(
        "film_id", "copies", F.coalesce(-F.col("top.level"), F.lit(0)).cast("bigint").alias("peak"),
        F.col("top.at").alias("peak_from"))


FILM_PEAK_DEMAND_SQL = """
WITH r AS (SELECT DISTINCT i.film_id, r.rental_id, r.rental_date, r.return_date
           FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id
           WHERE r.return_date IS NULL OR r.return_date > r.rental_date),
     s AS (SELECT a.film_id, a.rental_date AS moment, count(DISTINCT b.rental_id) AS rented
           FROM r a JOIN r b ON b.film_id = a.film_id AND b.rental_date <= a.rental_date
                             AND (b.return_date IS NULL OR b.return_date > a.rental_date) GROUP BY 1, 2),
     p AS (SELECT film_id, max(rented) AS peak, arg_min(moment, (-rented, moment)) AS peak_from FROM s GROUP BY 1),
     c AS (SELECT film_id, count(*) AS copies FROM inventory GROUP BY 1)
SELECT f.film_id, c.copies, coalesce(p.peak, 0) AS peak, p.peak_from
FROM film f JOIN c ON c.film_id = f.film_id LEFT JOIN p ON p.film_id = f.film_id
"""


def stockout_spells(stock_feed: DataFrame) -> DataFrame:
    """Per feed and product, each unbroken run of days on which the feed listed the product as out of stock.

    Only days with a usable response count: one that does not list the product ends the run, a day without a
    response says nothing. ``running`` marks runs that reach the feed's latest usable response.
    """
    by_day = Window.partitionBy("feed_id").orderBy("batch_date")
    covered = (stock_api.accepted_fetches(stock_feed).where(F.json_array_length("body").isNotNull())
               .select("feed_id", "batch_date")
               .select("*", F.row_number().over(by_day).alias("number"),
                       F.lead("batch_date").over(by_day).isNull().alias("latest")))
    listed = stock_reports(stock_feed).join(covered, ["feed_id", "batch_date"])
    by_product = Window.partitionBy("feed_id", "product_id").orderBy("number")
    return (listed.withColumn("spell", F.col("number") - F.row_number().over(by_product))
            .groupBy("feed_id", "product_id", "spell")
            .agg(F.min("batch_date").alias("first_day"), F.max("batch_date").alias("last_day"),
                 F.count(F.lit(1)).alias("days"), F.max("latest").alias("running")).drop("spell"))


STOCKOUT_SPELLS_SQL = "WITH " + STOCK_ACCEPTED_CTE + """,
cov AS (SELECT feed_id, batch_date, row_number() OVER (PARTITION BY feed_id ORDER BY batch_date) AS k,
               max(batch_date) OVER (PARTITION BY feed_id) AS latest FROM accb WHERE n IS NOT NULL),
l AS (SELECT DISTINCT feed_id, batch_date, product_id FROM items WHERE product_id IS NOT NULL),
g AS (SELECT l.*, cov.latest, k - row_number() OVER (PARTITION BY feed_id, product_id ORDER BY k) AS spell
      FROM l JOIN cov USING (feed_id, batch_date))
SELECT feed_id, product_id, min(batch_date) AS first_day, max(batch_date) AS last_day, count(*) AS days,
       max(batch_date) = max(latest) AS running
FROM g GROUP BY feed_id, product_id, spell
"""


SUBSTITUTES = 3
#: So many products of a department are compared in one piece, and so many of their sums at a time.
_PRODUCTS, _SUMS = 2_000, 1_000_000


def _largest_rises(orders: pa.Table, periods: pa.Table) -> pa.Table:
    """For each period, the products whose orders rose most against as many days before; one more than needed."""
    products, product = np.unique(orders["substitute_id"].to_numpy(), return_inverse=True)
    days, day = np.unique(orders["day"].cast(pa.int32()).to_numpy(), return_inverse=True)
    until = np.zeros((len(days) + 1, len(products)), np.int64)  # row i: all orders before the i-th day
    np.add.at(until, (day + 1, product), orders["ordered"].to_numpy())
    np.cumsum(until, axis=0, out=until)
    first, last = (periods[name].cast(pa.int32()).to_numpy().astype(np.int64) for name in ("first_day", "last_day"))
    start, middle, end = (np.searchsorted(days, moment) for moment in (2 * first - last - 1, first, last + 1))
    found = [np.zeros((4, 0), np.int64)]
    step = max(1, _SUMS // max(1, len(products)))
    for at in range(0, len(first) if len(products) else 0, step):
        part = slice(at, at + step)
        before = until[middle[part]] - until[start[part]]
        quantity = until[end[part]] - until[middle[part]]
        rise, row = quantity - before, np.arange(len(before))
        for _ in range(SUBSTITUTES + 1):
            best = rise.argmax(axis=1)  # of equal ones the first, which has the smallest id
            rows = row[rise[row, best] > 0]
            found.append(np.stack([rows + at, products[best[rows]], quantity[rows, best[rows]], before[rows, best[rows]]]))
            rise[row, best] = 0
    period, substitute, quantity, before = np.concatenate(found, axis=1)
    out = periods.select(["department_id", "first_day", "last_day"]).take(pa.array(period))
    for name, values in (("substitute_id", substitute), ("quantity", quantity), ("before", before)):
        out = out.append_column(name, pa.array(values))
    return out


def stockout_substitutes(stock_feed: DataFrame, shop_order: DataFrame, product: DataFrame) -> DataFrame:
    """Per out-of-stock spell, the products of the department whose orders rose most against as many days before.

    Orders are summed a product and day first. Spells of one department with the same days share one ranking, whatever
    feed or product they are about; it holds one product more than needed, as each spell leaves its own out. The
    products of a department are dealt over pieces, and only the best of each piece are sent on.
    """
    departments = product.select("product_id", F.col("department_id").cast("long").alias("department_id"))
    spells = (stockout_spells(stock_feed).select("feed_id", "product_id", "first_day", "last_day")
              .join(departments, "product_id"))
    pieces = departments.groupBy("department_id").agg(F.ceil(F.count(F.lit(1)) / _PRODUCTS).alias("pieces"))
    daily = (distinct_orders(shop_order).groupBy("product_id", F.col("order_date").alias("day"))
             .agg(F.sum("quantity").alias("ordered")).where("ordered IS NOT NULL AND day IS NOT NULL")
             .join(departments, "product_id").join(pieces, "department_id")
             .select(F.col("department_id").alias("department"), F.pmod(F.xxhash64("product_id"), "pieces").alias("piece"), "day",
                     F.col("product_id").cast("long").alias("substitute_id"), "ordered"))
    period = ["department_id", "first_day", "last_day"]
    asked = (spells.select(*period).distinct().join(pieces, "department_id")
             .select(*period, F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece")))
    rises = daily.groupBy("department", "piece").cogroup(asked.groupBy("department_id", "piece")).applyInArrow(
        _largest_rises, "department_id long, first_day date, last_day date, substitute_id long, quantity long, before long")
    rise = (F.col("quantity") - F.col("before")).desc()
    best = (rises.withColumn("place", F.row_number().over(Window.partitionBy(*period).orderBy(rise, "substitute_id")))
            .where(F.col("place") <= SUBSTITUTES + 1))
    by_spell = Window.partitionBy("feed_id", "product_id", "first_day").orderBy("place")
    return (spells.join(best, period).where("substitute_id != product_id").withColumn("rank", F.row_number().over(by_spell))
            .where(F.col("rank") <= SUBSTITUTES)
            .select("feed_id", "product_id", "first_day", "last_day", "rank", "substitute_id", "quantity", "before"))


STOCKOUT_SUBSTITUTES_SQL = "WITH s AS (" + STOCKOUT_SPELLS_SQL + """),
o AS (SELECT DISTINCT order_id, order_date, product_id, quantity FROM shop_order),
q AS (SELECT s.feed_id, s.product_id, s.first_day, s.last_day, o.product_id AS substitute_id,
             CAST(coalesce(sum(o.quantity) FILTER (WHERE o.order_date >= s.first_day), 0) AS BIGINT) AS quantity,
             CAST(coalesce(sum(o.quantity) FILTER (WHERE o.order_date < s.first_day), 0) AS BIGINT) AS before
      FROM s JOIN product p ON p.product_id = s.product_id
           JOIN product other ON other.department_id = p.department_id AND other.product_id <> p.product_id
           JOIN o ON o.product_id = other.product_id AND o.order_date <= s.last_day
                     AND o.order_date >= s.first_day - CAST(s.last_day - s.first_day + 1 AS INTEGER)
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY feed_id, product_id, first_day ORDER BY quantity - before DESC, substitute_id) AS rank
      FROM q WHERE quantity > before)
SELECT feed_id, product_id, first_day, last_day, rank, substitute_id, quantity, before FROM r WHERE rank <= 3
"""


def film_peak_demand_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film", "inventory", "rental"])
    return film_peak_demand(t["film"], t["inventory"], t["rental"])


def stockout_spells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stockout_spells(load_tables(spark, tables_dir, ["stock_feed"])["stock_feed"])


def stockout_substitutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["stock_feed", "shop_order", "product"])
    return stockout_substitutes(t["stock_feed"], t["shop_order"], t["product"])
