import datetime as dt

from pyspark.sql import functions as F

from shelfwise.session import run_dir
from shelfwise.streaming import payments

START = dt.datetime(2024, 1, 1)


def day(n):
    return None if n is None else START + dt.timedelta(days=n)


def rentals(spark, rows):
    """(rental_id, start, return) in days; the rental's copy has the number of its days allowed."""
    return spark.createDataFrame([(i, day(a), copy, 7, day(b), 1, day(a)) for i, a, b, copy in rows],
                                 "rental_id long, rental_date timestamp_ntz, inventory_id long, customer_id long, "
                                 "return_date timestamp_ntz, staff_id long, last_update timestamp_ntz")


def test_payments_match_rentals_near_them(spark):
    rows = [(1, 0, None, 2), (2, 1, None, 2), (3, 1, None, 2), (4, 8, None, 2), (2, 1, None, 2)]
    paid = [(11, 1, 3), (12, 1, 3.001), (13, 2, -2), (14, 4, 8), (14, 4, 8), (15, 4, 9), (16, None, 2), (17, 99, 2)]
    payment = spark.createDataFrame([(i, 7, 1, rental, None, day(at)) for i, rental, at in paid],
                                    "payment_id long, customer_id long, staff_id long, rental_id long, amount decimal(10,2), "
                                    "payment_date timestamp_ntz")
    rental, base = rentals(spark, rows), run_dir(spark, "test-payments")
    for first, last in [(-9, 1), (1, 5), (5, 20)]:
        rental.where((F.col("rental_date") >= day(first)) & (F.col("rental_date") < day(last))).write.mode("append").parquet(base + "/r")
        payment.where((F.col("payment_date") >= day(first)) & (F.col("payment_date") < day(last))).write.mode("append").parquet(base + "/p")
        payments.run_rental_payments(spark, base + "/r", base + "/p", base + "/out", base + "/checkpoint")
    rentals(spark, [(50, 90, None, 2)]).write.mode("append").parquet(base + "/r")
    payment.limit(1).selectExpr("51L AS payment_id", "customer_id", "staff_id", "50L AS rental_id", "amount",
                                "CAST('2024-03-31' AS TIMESTAMP_NTZ) AS payment_date").write.mode("append").parquet(base + "/p")
    found = payments.run_rental_payments(spark, base + "/r", base + "/p", base + "/out", base + "/checkpoint")
    matches = sorted((r.rental_id, r.payment_id or 0) for r in payments.paid_and_unpaid(found).collect() if r.rental_id != 50)
    assert matches == [(1, 11), (2, 13), (3, 0), (4, 14), (4, 15)]
    assert payments.count_unmatched_payments(found) == 3
