import datetime as dt

import pytest

from shelfwise.sources.api_source import fetch_with_retry, make_api_source, recorded_answers

# made-up responses for the test: one date's item array, keyed by date
BODIES = {
    "2024-01-01": '[{"product_id": 1, "date": "2024-01-01"}, {"product_id": "2", "date": "2024-01-01"}, '
                  '{"product_id": null, "date": "2024-01-01"}]',
    "2024-01-02": "[]",
    "2024-01-03": '{"message": "upstream unavailable"}',
}


class Auth:
    """Hands out an expired token first, then fresh ones."""

    def __init__(self):
        self.calls = 0

    def __call__(self):
        self.calls += 1
        return "expired" if self.calls == 1 else f"fresh-{self.calls}"


def fetch(date, token):
    if token == "expired":
        return 401, '{"message": "Invalid token"}'
    return 200, BODIES[date]


def always_401(date, token):
    return 401, '{"message": "Invalid token"}'


def test_retry_once_then_succeed():
    assert fetch_with_retry(fetch, Auth(), "2024-01-02") == (200, "[]")
    assert fetch_with_retry(always_401, Auth(), "2024-01-02")[0] == 401


def test_recorded_answers_are_asked_for_at_most_twice(spark):
    # made-up responses for the test: (feed, minute, status)
    rows = [(1, 1, 200), (1, 2, 200), (2, 1, 401), (2, 2, 200), (3, 1, 401), (3, 2, 401), (3, 3, 200), (4, 1, 401), (5, 1, 500), (5, 2, 200)]
    feed = spark.createDataFrame([(10 * f + i, f, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1, 0, i), s, f'b{s} "') for f, i, s in rows],
                                 "fetch_id long, feed_id long, batch_date date, fetched_at timestamp_ntz, status int, body string")
    found = {r.feed_id: (r.requests, r.fetch_id, r.status, r.body) for r in recorded_answers(feed).collect()}
    assert found == {1: (1, 11, 200, 'b200 "'), 2: (2, 22, 200, 'b200 "'), 3: (2, 32, 401, None), 4: (1, 41, 401, None), 5: (1, 51, 500, None)}


def test_one_partition_per_date_with_reauth(spark):
    spark.dataSource.register(make_api_source(fetch, Auth(), "stock_api_test"))
    df = spark.read.format("stock_api_test").option("dates", "2024-01-01,2024-01-02").load()
    assert df.rdd.getNumPartitions() == 2
    rows = sorted((r.product_id, str(r.date), str(r.batch_date)) for r in df.where("product_id IS NOT NULL").collect())
    assert rows == [(1, "2024-01-01", "2024-01-01"), (2, "2024-01-01", "2024-01-01")]
    assert df.count() == 3


def test_error_body_and_repeated_401_fail(spark):
    spark.dataSource.register(make_api_source(fetch, Auth(), "stock_api_err"))
    with pytest.raises(Exception):
        spark.read.format("stock_api_err").option("dates", "2024-01-03").load().collect()
    spark.dataSource.register(make_api_source(always_401, Auth(), "stock_api_401"))
    with pytest.raises(Exception):
        spark.read.format("stock_api_401").option("dates", "2024-01-01").load().collect()


def test_land_api_dates_replaces_only_rerun_dates(spark):
    from shelfwise.plans.layers import land_api_dates
    from shelfwise.session import run_dir
    spark.dataSource.register(make_api_source(fetch, Auth(), "stock_api_land"))
    root = run_dir(spark, "test-api")
    path = land_api_dates(spark, "stock_api_land", ["2024-01-01", "2024-01-02"], root)
    land_api_dates(spark, "stock_api_land", ["2024-01-01"], root)
    back = spark.read.schema("product_id BIGINT, date DATE, batch_date DATE").json(path)
    assert back.count() == 3
    assert {str(r.batch_date) for r in back.collect()} == {"2024-01-01"}
    spark.dataSource.register(make_api_source(lambda date, token: (200, "[]"), Auth(), "stock_api_land"))
    land_api_dates(spark, "stock_api_land", ["2024-01-01"], root)
    assert spark.read.schema(back.schema).json(path).count() == 0


def test_jdbc_reader_argument_checks(spark):
    from shelfwise.sources.jdbc import read_jdbc
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none")
    with pytest.raises(ValueError):
        read_jdbc(spark, "jdbc:none", table="t", partition_column="id")
