"""Bronze (raw, dated) and silver (typed, de-duplicated) layers.

Layout below a root folder::

    bronze/<table>/dt=<yyyy-mm-dd>/<version>/part-*.csv       whole-table copies of a date, header row
    extracts/<name>/dt=<yyyy-mm-dd>/<version>/part-*.csv      results for other systems, header row
    bronze/stock_api/items/batch_date=<d>/part-*.txt          landed API items, as JSON lines
    bronze/stock_api/outcomes/batch_date=<d>/part-*.parquet   one row per feed and date: how the fetch went
    quarantine/stock_api/batch_date=<d>/part-*.txt            rejected responses with a reason, as JSON lines
    silver/<table>/<version>/                                  snapshot, replaced on every run
    silver/stock_history/batch_date=<d>/                       every batch kept, one partition per date

The batch date is always an argument, never the clock, so backfills and reruns are repeatable: they replace their own
date and leave others. ``operators.versions`` finds the current version of a folder that has them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from shelfwise.operators.dedup import dedup
from shelfwise.operators.merge import upsert
from shelfwise.operators.versions import current_parts, read_if_written, replace_table
from shelfwise.operators.writes import overwrite_dates, overwrite_json_dates
from shelfwise.session import lasting_dir, run_dir
from shelfwise.sources import stock_api
from shelfwise.sources.api_source import recorded_answers
from shelfwise.sources.csv import COPY_OPTIONS, read_copy_csv, read_csv_inferred, write_copy_csv
from shelfwise.sources.tables import TABLES, load_tables, read_table

ITEM_DDL = "feed_id BIGINT, product_id BIGINT, item_date DATE"
OUTCOME_DDL = ("feed_id BIGINT, attempts BIGINT, unauthorized BIGINT, accepted_fetch_id BIGINT, outcome STRING, "
               "n_items BIGINT")
QUARANTINE_DDL = "feed_id BIGINT, accepted_fetch_id BIGINT, reason STRING, body STRING"


def as_date(batch_date) -> dt.date:
    """A batch date given as ``date`` or ``'yyyy-mm-dd'``; empty is an error."""
    if batch_date is None or batch_date == "":
        raise ValueError("a batch date is required")
    if isinstance(batch_date, dt.datetime):
        return batch_date.date()
    if isinstance(batch_date, dt.date):
        return batch_date
    return dt.date.fromisoformat(str(batch_date))


def _with_dt(schema: StructType, col: str = "dt") -> StructType:
    return StructType(list(schema.fields) + [StructField(col, DateType(), True)])


# ---- bronze: database copies ---------------------------------------------------------------------------

def copy_to_bronze(df: DataFrame, root: str, table: str, batch_date) -> None:
    """Copy a whole table to the bronze of a batch date; a rerun replaces that date, also by an empty table."""
    replace_table(df, f"{root}/bronze/{table}/dt={as_date(batch_date)}", "csv", COPY_OPTIONS)


def read_bronze_copy(spark: SparkSession, root: str, table: str, batch_date) -> DataFrame:
    """The current copy of a table for a batch date, read with the registry schema (never inferred), with its date as dt."""
    day = as_date(batch_date)
    folder = current_parts(spark, f"{root}/bronze/{table}/dt={day}")[0]
    return read_copy_csv(spark, folder, TABLES[table].schema).withColumn("dt", F.lit(day))


def land_table(df: DataFrame, bronze_root: str, table: str, batch_date) -> str:
    """Copy a whole table into ``bronze/<table>/dt=<batch_date>`` as COPY-style CSV; rerun replaces that date."""
    d = as_date(batch_date)
    path = f"{bronze_root}/{table}"
    # one date per call: keep the source's parallelism instead of funnelling the date into one task
    df.withColumn("dt", F.lit(d)).write.mode("overwrite").options(**COPY_OPTIONS) \
        .option("partitionOverwriteMode", "dynamic").partitionBy("dt").csv(path)
    return path


def read_bronze(spark: SparkSession, path: str, schema: StructType, batch_date=None) -> DataFrame:
    """Read a dated bronze CSV area with an explicit schema; ``batch_date`` prunes to one partition."""
    df = read_copy_csv(spark, path, _with_dt(schema))
    if batch_date is not None:
        df = df.where(F.col("dt") == F.lit(as_date(batch_date)))
    return df


def land_day_slices(shop_order: DataFrame, bronze_root: str, dates: Iterable, files_per_date: int = 1) -> str:
    """Land the ``shop_order`` rows of each order date in ``dates`` as ``dt=<order_date>``, all in one job.

    Each date's folder is committed by a rename at the end of the job, so a date is either the previous
    copy or the complete new one; dates outside ``dates`` are not touched.
    """
    ds = sorted({as_date(d) for d in dates})
    path = f"{bronze_root}/shop_order_daily"
    rows = shop_order.where(F.col("order_date").isin(ds)).withColumn("dt", F.col("order_date"))
    write_copy_csv(rows, path, partition_by=["dt"], spread_by="order_id", files_per_partition=files_per_date)
    return path


def landing_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per landed date of a day-slice area: rows stored and their summed quantity."""
    df = read_bronze(spark, path, TABLES["shop_order"].schema)
    return df.groupBy("dt").agg(F.count(F.lit(1)).alias("rows"), F.sum("quantity").cast("bigint").alias("qty"))


# ---- silver --------------------------------------------------------------------------------------------

def refine(df: DataFrame, silver_path: str) -> DataFrame:
    """Silver snapshot: each distinct row once (NULLs equal), written as the current version of the table."""
    return df.sparkSession.read.parquet(replace_table(dedup(df), silver_path))


def refine_bronze_date(spark: SparkSession, root: str, table: str, batch_date) -> DataFrame:
    """The bronze copy of one date to the table's silver snapshot."""
    return refine(read_bronze_copy(spark, root, table, batch_date).drop("dt"), f"{root}/silver/{table}")


# ---- bronze: out-of-stock API --------------------------------------------------------------------------

def _days(feed: DataFrame, dates) -> list[dt.date]:
    """The given batch dates, or all in the feed."""
    if dates is None:
        return [r.batch_date for r in feed.select("batch_date").distinct().collect()]
    return sorted({as_date(d) for d in dates})


def _date_filter(df: DataFrame, dates) -> DataFrame:
    return df if dates is None else df.where(F.col("batch_date").isin([as_date(d) for d in dates]))


def land_stock_feed(stock_feed: DataFrame, root: str, dates=None) -> dict[str, str]:
    """Land accepted API items per batch date, with a per feed-date outcome log and a quarantine.

    ``dates``: batch dates, by default all in the feed. Rerunning a date replaces only that date in all three areas, also
    where it has no items, no rejected responses or no fetch at all any more: it then reads as an empty, typed set of rows.
    """
    feed = _date_filter(stock_feed, dates)
    days = _days(feed, dates)
    paths = {"items": f"{root}/bronze/stock_api/items", "outcomes": f"{root}/bronze/stock_api/outcomes",
             "quarantine": f"{root}/quarantine/stock_api"}
    overwrite_json_dates(stock_api.landed_items(feed), days, paths["items"])
    outcomes = stock_api.fetch_outcomes(feed)
    overwrite_dates(outcomes, days, paths["outcomes"])
    bad = (outcomes.where(F.col("outcome").isin("error", "failed"))
           .join(feed.select(F.col("fetch_id").alias("accepted_fetch_id"), "body"), "accepted_fetch_id", "left")
           .withColumn("reason", F.when(F.col("outcome") == "error", "error_body").otherwise("no_accepted_fetch")))
    overwrite_json_dates(bad.select("feed_id", "batch_date", "accepted_fetch_id", "reason", "body"), days,
                         paths["quarantine"])
    return paths


def read_stock_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Responses rejected at their date's last landing: feed_id, accepted_fetch_id, reason, body, batch_date."""
    return spark.read.schema(QUARANTINE_DDL + ", batch_date DATE").json(path)


def read_stock_items(spark: SparkSession, items_path: str, outcomes_path: str, dates=None) -> DataFrame:
    """Landed items (feed_id, batch_date, product_id, item_date) of the landed dates."""
    items = spark.read.schema(ITEM_DDL + ", batch_date DATE").option("dateFormat", "yyyy-MM-dd").json(items_path)
    landed = spark.read.schema(OUTCOME_DDL + ", batch_date DATE").parquet(outcomes_path)
    items = items.join(landed.select("feed_id", "batch_date").distinct(), ["feed_id", "batch_date"], "left_semi")
    return _date_filter(items, dates).select("feed_id", "batch_date", "product_id", "item_date")


def stock_silver_snapshot(items: DataFrame, silver_path: str) -> DataFrame:
    """Silver snapshot of one batch: item dates dropped, distinct (feed_id, product_id)."""
    return refine(items.select("feed_id", "product_id"), silver_path)


def stock_silver_history(items: DataFrame, dates: Iterable, history_path: str) -> DataFrame:
    """Silver history: distinct (feed_id, batch_date, product_id), one partition per batch date.

    Each of ``dates`` is replaced by what ``items`` holds of it, though that be nothing; other dates stay.
    """
    days = [as_date(d) for d in dates]
    rows = items.select("feed_id", "batch_date", "product_id").where(F.col("batch_date").isin(days)).distinct()
    overwrite_dates(rows, days, history_path)
    return (items.sparkSession.read.schema("feed_id BIGINT, product_id BIGINT, batch_date DATE")
            .parquet(history_path).select("feed_id", "batch_date", "product_id"))


# ---- shop extracts -------------------------------------------------------------------------------------

def daily_orders(shop_order: DataFrame, product: DataFrame, order_date) -> DataFrame:
    """Order lines of one order date with their product attributes.

    Lines without a client or whose product has no aisle are left out (they cannot meet the client and
    aisle dimensions); each key column appears once.
    """
    d = as_date(order_date)
    orders = shop_order.where((F.col("order_date") == F.lit(d)) & F.col("client_id").isNotNull())
    prods = product.where(F.col("aisle_id").isNotNull()).select("product_id", "product_name", "aisle_id",
                                                                 "department_id")
    return orders.join(prods, "product_id", "inner").select(
        "order_id", "order_date", "client_id", "product_id", "quantity", "exported_at", "product_name", "aisle_id",
        "department_id")


DAILY_ORDERS_SCHEMA = ("order_id BIGINT, order_date DATE, client_id BIGINT, product_id BIGINT, quantity INT, "
                       "exported_at TIMESTAMP_NTZ, product_name STRING, aisle_id BIGINT, department_id BIGINT")

# Default batch dates of the registered jobs: a fixed, documented parameter (never the clock).
DEFAULT_BATCH_DATE = dt.date(2026, 1, 1)
DEFAULT_ORDER_DATE = dt.date(2025, 6, 30)


# ---- jobs ----------------------------------------------------------------------------------------------

def silver_rental_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine(read_table(spark, tables_dir, "rental"), lasting_dir(spark, tables_dir) + "/silver/rental")


def silver_payment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine(read_table(spark, tables_dir, "payment"), lasting_dir(spark, tables_dir) + "/silver/payment")


def silver_film_actor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refine(read_table(spark, tables_dir, "film_actor"), lasting_dir(spark, tables_dir) + "/silver/film_actor")


def _bronze_job(spark: SparkSession, tables_dir: str, table: str, batch_date, root: str | None) -> DataFrame:
    root = root or lasting_dir(spark, tables_dir)
    copy_to_bronze(read_table(spark, tables_dir, table), root, table, batch_date)
    return read_bronze_copy(spark, root, table, batch_date)


def shop_order_to_bronze_job(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE,
                             root: str | None = None) -> DataFrame:
    return _bronze_job(spark, tables_dir, "shop_order", batch_date, root)


def product_to_bronze_job(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE,
                          root: str | None = None) -> DataFrame:
    return _bronze_job(spark, tables_dir, "product", batch_date, root)


def _silver_job(spark: SparkSession, tables_dir: str, table: str, batch_date) -> DataFrame:
    """Copy the table to the bronze of a batch date, then refine that date to silver."""
    root = lasting_dir(spark, tables_dir)
    copy_to_bronze(read_table(spark, tables_dir, table), root, table, batch_date)
    return refine_bronze_date(spark, root, table, batch_date)


def silver_product_job(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    return _silver_job(spark, tables_dir, "product", batch_date)


def silver_shop_order_job(spark: SparkSession, tables_dir: str, batch_date=DEFAULT_BATCH_DATE) -> DataFrame:
    return _silver_job(spark, tables_dir, "shop_order", batch_date)


def initial_full_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export product and shop_order whole under the batch id 'init'; count the rows read back."""
    root = run_dir(spark, "bronze") + "/init"
    parts = []
    for name in ("product", "shop_order"):
        write_copy_csv(read_table(spark, tables_dir, name), f"{root}/{name}")
        back = read_copy_csv(spark, f"{root}/{name}", TABLES[name].schema)
        parts.append(back.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                            "row_count"))
    return parts[0].unionByName(parts[1])


def daily_orders_extract_job(spark: SparkSession, tables_dir: str, order_date=DEFAULT_ORDER_DATE,
                             root: str | None = None) -> DataFrame:
    t = load_tables(spark, tables_dir, ["shop_order", "product"])
    path = f"{root or lasting_dir(spark, tables_dir)}/extracts/daily_orders/dt={as_date(order_date)}"
    folder = replace_table(daily_orders(t["shop_order"], t["product"], order_date), path, "csv", COPY_OPTIONS)
    return read_copy_csv(spark, folder, DAILY_ORDERS_SCHEMA)


def stock_feed_to_bronze_job(spark: SparkSession, tables_dir: str, dates=None, root: str | None = None) -> DataFrame:
    paths = land_stock_feed(read_table(spark, tables_dir, "stock_feed"), root or lasting_dir(spark, tables_dir), dates)
    return read_stock_items(spark, paths["items"], paths["outcomes"], dates)


def stock_api_extract_job(spark: SparkSession, tables_dir: str, dates=None) -> DataFrame:
    """The API's answer for every feed and each of the dates (default: all), asked with one renewal of an expired token."""
    return recorded_answers(_date_filter(read_table(spark, tables_dir, "stock_feed"), dates))


def stock_bronze_to_silver_job(spark: SparkSession, tables_dir: str, batch_date=None) -> DataFrame:
    """Land batch date D (default: the latest batch date in the feed) and refresh the silver snapshot."""
    feed = read_table(spark, tables_dir, "stock_feed")
    if batch_date is None:
        batch_date = feed.select(F.max("batch_date")).first()[0]
    root = lasting_dir(spark, tables_dir)
    paths = land_stock_feed(feed, root, [batch_date])
    items = read_stock_items(spark, paths["items"], paths["outcomes"], [batch_date])
    return stock_silver_snapshot(items, root + "/silver/stock")


def stock_silver_history_job(spark: SparkSession, tables_dir: str, dates=None, root: str | None = None) -> DataFrame:
    """Land the given batch dates (default: all in the feed) and bring their part of the history up to date."""
    feed = read_table(spark, tables_dir, "stock_feed")
    root, days = root or lasting_dir(spark, tables_dir), _days(feed, dates)
    paths = land_stock_feed(feed, root, days)
    items = read_stock_items(spark, paths["items"], paths["outcomes"], days)
    return stock_silver_history(items, days, root + "/silver/stock_history")


def copy_csv_roundtrip_patron_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_dir(spark, "exports") + "/patron_csv"
    write_copy_csv(read_table(spark, tables_dir, "patron"), path)
    return read_copy_csv(spark, path, TABLES["patron"].schema)


def csv_read_inferred_types_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = run_dir(spark, "exports") + "/patron_csv"
    write_copy_csv(read_table(spark, tables_dir, "patron"), path)
    return read_csv_inferred(spark, path)


# ---- DuckDB statements of the results ------------------------------------------------------------------

SILVER_RENTAL_SQL = "SELECT DISTINCT * FROM rental"
SILVER_PAYMENT_SQL = "SELECT DISTINCT * FROM payment"
SILVER_FILM_ACTOR_SQL = "SELECT DISTINCT * FROM film_actor"
SILVER_PRODUCT_SQL = "SELECT DISTINCT * FROM product"
SILVER_SHOP_ORDER_SQL = "SELECT DISTINCT * FROM shop_order"
SHOP_ORDER_TO_BRONZE_SQL = "SELECT *, DATE '2026-01-01' AS dt FROM shop_order"
PRODUCT_TO_BRONZE_SQL = "SELECT *, DATE '2026-01-01' AS dt FROM product"
INITIAL_FULL_LOAD_SQL = ("SELECT 'product' AS table_name, count(*) AS row_count FROM product "
                         "UNION ALL SELECT 'shop_order', count(*) FROM shop_order")
DAILY_ORDERS_EXTRACT_SQL = """
SELECT o.order_id, o.order_date, o.client_id, o.product_id, o.quantity, o.exported_at, p.product_name, p.aisle_id,
       p.department_id
FROM shop_order o JOIN product p ON p.product_id = o.product_id
WHERE o.order_date = DATE '2025-06-30' AND o.client_id IS NOT NULL AND p.aisle_id IS NOT NULL
"""
COPY_CSV_ROUNDTRIP_PATRON_SQL = "SELECT * FROM patron"

_LATEST_ITEMS = """
WITH acc AS (SELECT feed_id, batch_date, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
             FROM stock_feed WHERE status = 200 GROUP BY 1, 2),
     accb AS (SELECT a.feed_id, a.batch_date, s.body FROM acc a JOIN stock_feed s ON s.fetch_id = a.fetch_id
              WHERE json_type(s.body) = 'ARRAY'),
     items AS (SELECT feed_id, batch_date, TRY_CAST(e.product_id AS BIGINT) AS product_id
               FROM (SELECT feed_id, batch_date,
                            unnest(from_json(body, '[{"product_id": "VARCHAR", "date": "VARCHAR"}]')) AS e FROM accb))
"""
STOCK_BRONZE_TO_SILVER_SQL = _LATEST_ITEMS + """
SELECT DISTINCT feed_id, product_id FROM items WHERE batch_date = (SELECT max(batch_date) FROM stock_feed)
"""
STOCK_API_EXTRACT_SQL = """
WITH a AS (SELECT *, row_number() OVER w AS n, lead(fetch_id) OVER w AS next_id
           FROM stock_feed WINDOW w AS (PARTITION BY feed_id, batch_date ORDER BY fetched_at, fetch_id)),
     k AS (SELECT feed_id, batch_date, CASE WHEN status = 401 AND next_id IS NOT NULL THEN 2 ELSE 1 END AS requests FROM a WHERE n = 1)
SELECT k.feed_id, k.batch_date, k.requests, a.fetch_id, a.status, CASE WHEN a.status < 400 THEN a.body END AS body
FROM k JOIN a ON a.feed_id = k.feed_id AND a.batch_date = k.batch_date AND a.n = k.requests
"""
STOCK_SILVER_HISTORY_SQL = _LATEST_ITEMS + "SELECT DISTINCT feed_id, batch_date, product_id FROM items"


# ---- merge of change batches ---------------------------------------------------------------------------

MERGE_LOG_DDL = "batch_date DATE, rows BIGINT"


def land_change_batches(changes: DataFrame, root: str) -> str:
    """Store change rows, each tagged with its ``batch_date``, as one Parquet table clustered by batch."""
    path = f"{root}/bronze/changes"
    changes.repartitionByRange("batch_date").sortWithinPartitions("batch_date").write.mode("append").parquet(path)
    return path


def merge_pending_batches(spark: SparkSession, batches_path: str, schema: StructType, target_path: str,
                          log_path: str, key: str, order_col: str, dates=None, buckets: int = 16) -> int:
    """Merge the landed batches not yet in the merge log into the keyed target, oldest first.

    The rule (a key's row is replaced by a row with a later or equal ``order_col``; among equal ones the
    later batch wins) is associative, so the pending batches are merged in one atomic bucket rewrite with
    the same result as one merge per batch. The log (one appended file per run, listing the merged batch
    dates) is written after the target: a run stopped in between re-merges those batches on restart,
    which changes nothing. ``dates`` limits the run to some batches. Returns the number of batches merged.
    """
    batches = spark.read.schema(StructType(list(schema.fields) + [StructField("batch_date", DateType())])) \
        .parquet(batches_path)
    if dates is not None:
        batches = batches.where(F.col("batch_date").isin([as_date(d) for d in dates]))
    done = read_if_written(spark, log_path, MERGE_LOG_DDL)
    pending = batches if done is None else batches.join(done.select("batch_date"), "batch_date", "left_anti")
    merged = pending.groupBy("batch_date").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    n = merged.count()
    if n == 0:
        return 0
    upsert(pending, target_path, key, order_col, buckets, batch_order="batch_date")
    merged.coalesce(1).write.mode("append").parquet(log_path)
    return n


def land_api_dates(spark: SparkSession, source_name: str, dates, root: str) -> str:
    """Fetch the given dates from a registered API data source and land them as dated bronze JSON.

    The fetch runs on the executors (one partition per date); a rerun of a date replaces only that date, also
    where it has no items any more.
    """
    ds = [as_date(d) for d in dates]
    items = spark.read.format(source_name).option("dates", ",".join(map(str, ds))).load()
    path = f"{root}/bronze/api/{source_name}"
    overwrite_json_dates(items, ds, path)
    return path
