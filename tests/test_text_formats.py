from pyspark.sql import functions as F

from shelfwise.session import run_dir
from shelfwise.sources.csv import read_copy_csv, write_copy_csv
from shelfwise.sources.stock_api import parsed_items


def test_null_empty_and_marker_like_texts_stay_apart(spark):
    rows = [(1, None), (2, ""), (3, "\\N"), (4, 'a "quoted", text\nof two lines'), (5, " ")]
    path = run_dir(spark, "test_csv")
    write_copy_csv(spark.createDataFrame(rows, "id long, text string"), path)
    assert sorted(map(tuple, read_copy_csv(spark, path, "id long, text string").collect())) == rows


def test_each_array_element_gives_one_item(spark):
    # Made up for the test: one element is no object.
    body = '[5, {"product_id": 8}, {"product_id": "9", "date": "2025-01-02"}, null]'
    row = spark.range(1).select(parsed_items(F.lit(body)).alias("x")).first()
    assert [r and r.product_id for r in row.x] == [None, 8, 9, None]
