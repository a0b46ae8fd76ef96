"""The out-of-stock API responses: choosing the accepted fetch and parsing its body into item rows.

A response body is a JSON array of ``{"product_id": n, "date": "yyyy-mm-dd"}`` objects, ``[]``, or an
error object ``{"message": ...}``. A 401 answer (expired token) is retried once and never accepted.
Parsing runs row by row inside Spark (``from_json`` / ``json_array_length``), so bodies never pass
through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ITEM_SCHEMA = "struct<product_id:string,date:string>"
OK = 200
UNAUTHORIZED = 401


def accepted_fetches(stock_feed: DataFrame) -> DataFrame:
    """Per (feed_id, batch_date), the accepted fetch: status 200, latest fetched_at, ties to larger fetch_id.

    A mergeable ``max`` over (fetched_at, fetch_id); the body is fetched back by a join on fetch_id so the
    aggregate never carries the (possibly large) body text.
    """
    best = (stock_feed.where(F.col("status") == OK)
            .groupBy("feed_id", "batch_date")
            .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m"))
            .select("feed_id", "batch_date", F.col("_m.fetch_id").alias("fetch_id")))
    return best.join(stock_feed.select("fetch_id", "fetched_at", "body"), "fetch_id", "inner")


def classify_body(body) -> tuple:
    """(n_items, outcome) Columns: n_items = array length or NULL; outcome 'items' | 'empty' | 'error'."""
    n = F.json_array_length(body)
    outcome = F.when(n.isNull(), "error").when(n == 0, "empty").otherwise("items")
    return n, outcome


def parsed_items(body) -> "F.Column":
    """The body as an array of (product_id BIGINT, date DATE); NULL if the body is not a JSON array.

    A quoted number becomes that integer, NULL or non-numeric product ids stay NULL. Elements are parsed one by
    one, so one that is no object gives an item of NULLs and leaves the others as they are.
    """
    arr = F.transform(F.from_json(body, "array<string>"), lambda e: F.from_json(e, ITEM_SCHEMA))
    typed = F.transform(arr, lambda e: F.struct(
        e["product_id"].try_cast("bigint").alias("product_id"),
        e["date"].try_cast("date").alias("date")))
    return F.when(F.json_array_length(body).isNotNull(), typed)


def fetch_outcomes(stock_feed: DataFrame) -> DataFrame:
    """Per (feed_id, batch_date): attempts, 401 answers, accepted fetch, its outcome and item count."""
    attempts = stock_feed.groupBy("feed_id", "batch_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum((F.col("status") == UNAUTHORIZED).cast("int")).cast("bigint").alias("unauthorized"))
    acc = accepted_fetches(stock_feed)
    n, outcome = classify_body(F.col("body"))
    acc = acc.select("feed_id", "batch_date", F.col("fetch_id").alias("accepted_fetch_id"),
                     outcome.alias("outcome"), F.coalesce(n, F.lit(0)).cast("bigint").alias("n_items"))
    return (attempts.join(acc, ["feed_id", "batch_date"], "left")
            .select("feed_id", "batch_date", "attempts", "unauthorized", "accepted_fetch_id",
                    F.coalesce("outcome", F.lit("failed")).alias("outcome"),
                    F.coalesce("n_items", F.lit(0)).cast("bigint").alias("n_items")))


def landed_items(stock_feed: DataFrame) -> DataFrame:
    """Item rows of the accepted array bodies: feed_id, batch_date, product_id, item_date.

    Repeated elements stay repeated; ``[]`` and error bodies give no rows.
    """
    items = accepted_fetches(stock_feed).select("feed_id", "batch_date", F.explode(parsed_items(F.col("body"))).alias("_e"))
    return items.select("feed_id", "batch_date", F.col("_e.product_id").alias("product_id"), F.col("_e.date").alias("item_date"))


def items_as_json(stock_feed: DataFrame) -> DataFrame:
    """Per feed-date with an accepted array body: item count and the items re-encoded as one JSON array."""
    acc = accepted_fetches(stock_feed).select("feed_id", "batch_date", parsed_items(F.col("body")).alias("_items"))
    enc = F.transform("_items", lambda e: F.struct(
        e["product_id"].alias("product_id"), F.date_format(e["date"], "yyyy-MM-dd").alias("date")))
    return (acc.where(F.col("_items").isNotNull())
            .select("feed_id", "batch_date", F.size("_items").cast("bigint").alias("n_items"),
                    F.to_json(enc, {"ignoreNullFields": "false"}).alias("items_json")))
