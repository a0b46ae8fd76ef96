import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.dedup import union_branches
from shelfwise.operators.versions import current_parts, make_current, outdated_folders
from shelfwise.plans import layers as m
from shelfwise.plans import shop
from shelfwise.session import run_dir
from shelfwise.sources.csv import read_copy_csv, write_copy_csv
from shelfwise.sources.tables import TABLES, read_table
from tests.compare import assert_same, duck

CASES = [
    (m.silver_rental_job, m.SILVER_RENTAL_SQL),
    (m.silver_payment_job, m.SILVER_PAYMENT_SQL),
    (m.silver_film_actor_job, m.SILVER_FILM_ACTOR_SQL),
    (m.silver_shop_order_job, m.SILVER_SHOP_ORDER_SQL),
    (m.shop_order_to_bronze_job, m.SHOP_ORDER_TO_BRONZE_SQL),
    (m.product_to_bronze_job, m.PRODUCT_TO_BRONZE_SQL),
    (m.initial_full_load_job, m.INITIAL_FULL_LOAD_SQL),
    (m.daily_orders_extract_job, m.DAILY_ORDERS_EXTRACT_SQL),
    (m.copy_csv_roundtrip_patron_job, m.COPY_CSV_ROUNDTRIP_PATRON_SQL),
    (m.stock_feed_to_bronze_job, shop.STOCK_ITEMS_SQL),
    (m.stock_api_extract_job, m.STOCK_API_EXTRACT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_layer_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_stock_silver_snapshot_and_history(spark, odd):
    con = duck(odd)
    d = con.sql("SELECT max(batch_date) FROM stock_feed").fetchall()[0][0]
    items = "WITH " + shop.STOCK_ACCEPTED_CTE + " SELECT * FROM items"
    assert_same(m.stock_bronze_to_silver_job(spark, odd), con,
                f"SELECT DISTINCT feed_id, product_id FROM ({items}) WHERE batch_date = DATE '{d}'")
    assert_same(m.stock_silver_history_job(spark, odd), con,
                f"SELECT DISTINCT feed_id, batch_date, product_id FROM ({items})")


def test_partition_rerun_replaces_only_its_date(spark, sf0001):
    root = run_dir(spark, "test-rerun")
    orders = read_table(spark, sf0001, "shop_order")
    m.land_table(orders, root, "shop_order", "2026-01-01")
    m.land_table(orders.limit(5), root, "shop_order", "2026-01-02")
    m.land_table(orders, root, "shop_order", "2026-01-02")  # rerun: replaces only 2026-01-02
    m.land_table(orders, root, "shop_order", "2026-01-02")
    schema = TABLES["shop_order"].schema
    counts = {r.dt: r["count"] for r in m.read_bronze(spark, f"{root}/shop_order", schema).groupBy("dt").count().collect()}
    n = orders.count()
    assert counts == {dt.date(2026, 1, 1): n, dt.date(2026, 1, 2): n}
    with pytest.raises(ValueError):
        m.land_table(orders, root, "shop_order", "")


def test_stock_rerun_and_empty_date(spark, odd):
    feed = read_table(spark, odd, "stock_feed")
    root = run_dir(spark, "test-stock")
    paths = m.land_stock_feed(feed, root)
    before = m.read_stock_items(spark, paths["items"], paths["outcomes"]).count()
    some = feed.select(F.max("batch_date")).first()[0]
    m.land_stock_feed(feed, root, [some])
    assert m.read_stock_items(spark, paths["items"], paths["outcomes"]).count() == before
    out = spark.read.parquet(paths["outcomes"])
    empty = out.where("outcome = 'empty'").select("batch_date").first()
    if empty is not None:
        items = m.read_stock_items(spark, paths["items"], paths["outcomes"], [empty.batch_date])
        assert items.dtypes == [("feed_id", "bigint"), ("batch_date", "date"), ("product_id", "bigint"),
                                ("item_date", "date")]
    q = m.read_stock_quarantine(spark, paths["quarantine"])
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"error_body", "no_accepted_fetch"}
    assert q.count() == out.where("outcome IN ('error', 'failed')").count()


def test_a_rerun_date_loses_its_old_items_and_rejected_responses(spark):
    # made-up responses for the test: the first date loses its items, the second date's error is mended
    ddl = "fetch_id long, feed_id long, batch_date date, fetched_at timestamp_ntz, status int, body string"
    at, days = dt.datetime(2025, 1, 9), [dt.date(2025, 1, d) for d in (1, 2, 3)]
    item = '[{"product_id": 8, "date": "2025-01-01"}]'

    def land(*bodies):
        feed = [(i, 1, day, at, 200, body) for i, (day, body) in enumerate(zip(days, bodies))]
        paths = m.land_stock_feed(spark.createDataFrame(feed, ddl), root)
        return (sorted(r.batch_date.day for r in m.read_stock_items(spark, paths["items"], paths["outcomes"]).collect()),
                sorted(r.batch_date.day for r in m.read_stock_quarantine(spark, paths["quarantine"]).collect()))

    root = run_dir(spark, "test-stock")
    assert land(item, '{"message": "down"}', item) == ([1, 3], [2])
    assert land("[]", item) == ([2, 3], [])


def test_history_dates_rerun_without_items_end_up_empty(spark):
    ddl, root = "feed_id long, batch_date date, product_id long, item_date date", run_dir(spark, "test-history")
    days = [dt.date(2025, 1, d) for d in (1, 2, 3)]

    def update(items, dates):
        rows = spark.createDataFrame([(1, day, product, day) for day, product in items], ddl)
        return sorted((r.batch_date.day, r.product_id) for r in m.stock_silver_history(rows, dates, root).collect())

    assert update([(days[0], 5), (days[0], 5), (days[1], 6), (days[2], 7)], days) == [(1, 5), (2, 6), (3, 7)]
    assert update([], days[:1]) == [(2, 6), (3, 7)]
    assert update([(days[2], 8)], days[1:]) == [(3, 8)]
    assert update([(days[0], 9), (days[1], 9)], days[:1]) == [(1, 9), (3, 8)]


def test_a_date_without_any_fetch_loses_its_old_rows(spark, odd):
    feed, root = read_table(spark, odd, "stock_feed"), run_dir(spark, "test-stock")
    day = feed.where("status = 200").select(F.max("batch_date")).first()[0]
    paths = m.land_stock_feed(feed, root)
    others = m.read_stock_items(spark, paths["items"], paths["outcomes"]).where(F.col("batch_date") != day).count()
    m.land_stock_feed(feed.where(F.col("batch_date") != day), root, [day])
    assert spark.read.parquet(paths["outcomes"]).where(F.col("batch_date") == day).count() == 0
    assert m.read_stock_items(spark, paths["items"], paths["outcomes"]).count() == others


def test_dated_jobs_keep_one_copy_a_date(spark, sf0001):
    root = run_dir(spark, "test-bronze")
    for job, path in [(m.shop_order_to_bronze_job, "bronze/shop_order"), (m.daily_orders_extract_job, "extracts/daily_orders")]:
        first = job(spark, sf0001, "2025-06-29", root=root)
        rows = first.count()
        other = current_parts(spark, f"{root}/{path}/dt=2025-06-29")
        assert job(spark, sf0001, "2025-06-30", root=root).count() == job(spark, sf0001, "2025-06-30", root=root).count()
        assert current_parts(spark, f"{root}/{path}/dt=2025-06-29") == other and first.count() == rows
        assert len(outdated_folders(spark, f"{root}/{path}/dt=2025-06-30")) == 1
    counts = [m.stock_feed_to_bronze_job(spark, sf0001, root=root).count() for _ in range(2)]
    assert counts[0] == counts[1]


def test_outdated_folders_never_hold_a_current_part(spark):
    path = run_dir(spark, "test-versions")
    assert outdated_folders(spark, path) == []
    for folder, parts in [("a", [0, 1, 2]), ("b", [1]), ("c", [0, 2]), ("d", [1])]:
        make_current(spark, path, folder, parts)
        assert not set(outdated_folders(spark, path)) & set(current_parts(spark, path).values())
    assert outdated_folders(spark, path) == [f"{path}/a", f"{path}/b"]


def test_union_of_branches(spark):
    one = spark.createDataFrame([(1, None), (1, None), (2, "b")], "k long, v string")
    assert union_branches(one, one.select("v", "k")).count() == 6
    assert sorted(map(tuple, union_branches(one, one, distinct=True).collect())) == [(1, None), (2, "b")]


def test_copy_csv_keeps_every_value(spark):
    # made-up values for the test: quotes, commas, backslashes, line breaks, blanks, NULL vs empty
    rows = [(1, 'he said "hi", ok', "a\\b", "", None, "01234", "line1\nline2", " x "),
            (2, None, "", '""', "\\n", None, ",", "'")]
    df = spark.createDataFrame(rows, "id long, a string, b string, c string, d string, e string, f string, g string")
    path = run_dir(spark, "test-csv")
    write_copy_csv(df, path)
    back = read_copy_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_merge_rule_later_or_equal_wins(spark):
    from shelfwise.operators.merge import read_keyed, upsert
    target = run_dir(spark, "test-merge") + "/t"
    ddl = "k long, v string, ts long"
    upsert(spark.createDataFrame([(1, "a", 5), (2, "b", 5)], ddl), target, "k", "ts", 4)
    upsert(spark.createDataFrame([(1, "old", 4), (2, "same", 5), (3, "c", 1)], ddl), target, "k", "ts", 4)
    got = {r.k: r.v for r in read_keyed(spark, target).collect()}
    assert got == {1: "a", 2: "same", 3: "c"}
    # two batches at once: the later batch wins a tie, whatever the row order
    rows = spark.createDataFrame([(4, "first", 9, 1), (4, "second", 9, 2), (5, "x", 3, 2), (5, "y", 8, 1)],
                                 ddl + ", b int")
    upsert(rows, target, "k", "ts", 4, batch_order="b")
    upsert(rows, target, "k", "ts", 4, batch_order="b")  # repeatable
    got = {r.k: r.v for r in read_keyed(spark, target).collect()}
    assert got == {1: "a", 2: "same", 3: "c", 4: "second", 5: "y"}


def test_inferred_csv_types(spark):
    # made-up export for the test: an int code with leading zeros, a decimal, a timestamp, text, NULL
    rows = [(1, "01234", 2.5, "2024-01-02 03:04:05.123456", "a,b"), (2, None, None, None, "")]
    df = spark.createDataFrame(rows, "id int, zip string, amount double, ts string, note string") \
        .selectExpr("id", "zip", "amount", "CAST(ts AS TIMESTAMP_NTZ) AS ts", "note")
    path = run_dir(spark, "test-infer")
    write_copy_csv(df, path)
    from shelfwise.sources.csv import read_csv_inferred
    got = read_csv_inferred(spark, path)
    types = dict(got.dtypes)
    assert types["id"] == "int" and types["amount"] == "double" and types["note"] == "string"
    assert types["ts"].startswith("timestamp")
    assert types["zip"] == "int"  # inference drops the leading zero: why silver reads use a fixed schema
    back = {r.id: r for r in got.collect()}
    assert back[2].zip is None and back[2].note == "" and back[1].note == "a,b"
    assert m.csv_read_inferred_types_job(spark, _root(spark)).count() > 0


def _root(spark):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_a_merge_stopped_before_the_switch_leaves_the_table_whole(spark, monkeypatch):
    from shelfwise.operators import merge
    target, ddl = run_dir(spark, "test"), "k long, v string, ts int"
    merge.upsert(spark.createDataFrame([(k, "old", 1) for k in range(50)], ddl), target, "k", "ts", 4)
    later = spark.createDataFrame([(k, "new", 2) for k in range(20, 70)], ddl)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(merge, "make_current", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge.upsert(later, target, "k", "ts", 4)
    assert merge.read_keyed(spark, target).where("v = 'old'").count() == 50
    merge.upsert(later, target, "k", "ts", 4)
    assert sorted((r.v, r["count"]) for r in merge.read_keyed(spark, target).groupBy("v").count().collect()) == [
        ("new", 50), ("old", 20)]
