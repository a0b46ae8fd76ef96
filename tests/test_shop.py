import pytest
from pyspark.sql import functions as F

from shelfwise.plans import shop as m
from shelfwise.sources import stock_api
from shelfwise.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    (m.department_daily_quantity_job, m.DEPARTMENT_DAILY_QUANTITY_SQL),
    (m.top_products_per_department_job, m.TOP_PRODUCTS_PER_DEPARTMENT_SQL),
    (m.late_order_exports_job, m.LATE_ORDER_EXPORTS_SQL),
    (m.client_basket_stats_job, m.CLIENT_BASKET_STATS_SQL),
    (m.hot_product_daily_share_job, m.HOT_PRODUCT_DAILY_SHARE_SQL),
    (m.product_name_groups_job, m.PRODUCT_NAME_GROUPS_SQL),
    (m.stock_fetch_outcomes_job, m.STOCK_FETCH_OUTCOMES_SQL),
    (m.product_stockout_days_job, m.PRODUCT_STOCKOUT_DAYS_SQL),
    (m.orders_during_stockout_job, m.ORDERS_DURING_STOCKOUT_SQL),
    (m.feed_coverage_gaps_job, m.FEED_COVERAGE_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_shop_query_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_landed_items_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    items = stock_api.landed_items(read_table(spark, root, "stock_feed"))
    assert_same(items, duck(root), m.STOCK_ITEMS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_items_json_parses_back_to_landed_items(spark, request, which):
    root = request.getfixturevalue(which)
    enc = m.stock_items_as_json_job(spark, root)
    back = enc.select("feed_id", "batch_date", F.explode(
        F.from_json("items_json", "array<struct<product_id:bigint,date:date>>")).alias("e")).select(
        "feed_id", "batch_date", F.col("e.product_id").alias("product_id"), F.col("e.date").alias("item_date"))
    assert_same(back, duck(root), m.STOCK_ITEMS_SQL)
    # every accepted array body is present, empty ones included
    con = duck(root)
    n_arrays = con.sql("WITH " + m.STOCK_ACCEPTED_CTE + " SELECT count(*) FROM accb WHERE n IS NOT NULL").fetchall()[0][0]
    assert enc.count() == n_arrays
    assert enc.where("n_items = 0 AND items_json = '[]'").count() == \
        con.sql("WITH " + m.STOCK_ACCEPTED_CTE + " SELECT count(*) FROM accb WHERE n = 0").fetchall()[0][0]


def test_body_parsing_edge_cases(spark):
    # invented response bodies for the test: numbers, quoted numbers, NULL, text, repeats, error object
    rows = [
        (1, 7, "2024-01-01", "2024-01-02 00:00:00", 200, '[{"product_id": 8, "date": "2024-01-01"}, '
         '{"product_id": "3", "date": "2024-01-01"}, {"product_id": null, "date": "2024-01-01"}, '
         '{"product_id": "x1", "date": "2024-01-01"}, {"product_id": 8, "date": "2024-01-01"}]'),
        (2, 7, "2024-01-01", "2024-01-01 23:00:00", 200, '[{"product_id": 99, "date": "2024-01-01"}]'),
        (3, 7, "2024-01-02", "2024-01-03 00:00:00", 401, '{"message": "Invalid token"}'),
        (4, 7, "2024-01-02", "2024-01-03 00:01:00", 200, '{"message": "upstream unavailable"}'),
        (5, 7, "2024-01-03", "2024-01-04 00:00:00", 200, "[]"),
        (6, 7, "2024-01-04", "2024-01-05 00:00:00", 401, '{"message": "Invalid token"}'),
    ]
    df = spark.createDataFrame(rows, "fetch_id long, feed_id long, b string, f string, status int, body string") \
        .selectExpr("fetch_id", "feed_id", "CAST(b AS DATE) AS batch_date", "CAST(f AS TIMESTAMP_NTZ) AS fetched_at",
                    "status", "body")
    key = lambda x: (x[0] is None, x[0] or 0)
    items = sorted(((r.product_id, str(r.item_date)) for r in stock_api.landed_items(df).collect()), key=key)
    assert items == sorted([(8, "2024-01-01"), (3, "2024-01-01"), (None, "2024-01-01"), (None, "2024-01-01"),
                            (8, "2024-01-01")], key=key)
    out = {str(r.batch_date): (r.attempts, r.unauthorized, r.accepted_fetch_id, r.outcome, r.n_items)
           for r in stock_api.fetch_outcomes(df).collect()}
    assert out == {"2024-01-01": (2, 0, 1, "items", 5), "2024-01-02": (2, 1, 4, "error", 0),
                   "2024-01-03": (1, 0, 5, "empty", 0), "2024-01-04": (1, 1, None, "failed", 0)}
