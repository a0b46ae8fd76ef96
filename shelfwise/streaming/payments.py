"""Rentals matched with their payments while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.streaming.jobs import read_stream, run_available

PAY_WITHIN_DAYS = 3
RESULT_DDL = ("rental_id BIGINT, rental_date TIMESTAMP_NTZ, customer_id BIGINT, payment_id BIGINT, amount DECIMAL(10,2), "
              "payment_date TIMESTAMP_NTZ")


def rental_payments(rental: DataFrame, payment: DataFrame, days: int = PAY_WITHIN_DAYS, delay: str = "0 seconds") -> DataFrame:
    """Each rental with its payments of at most ``days`` * 24 hours before or after it, and what stays without a match.

    A rental without such a payment has NULL payment columns, a payment without such a rental NULL rental columns. Either
    comes out, and is forgotten, once event time has passed it by ``days``: until then its match may still arrive.
    Repeated rows count once. ``delay`` is how much later than others a record may arrive.
    """
    def once(stream: DataFrame, key: str, time: str, at: str) -> DataFrame:
        return stream.withColumn(at, F.col(time).cast("timestamp")).withWatermark(at, delay).dropDuplicatesWithinWatermark([key])

    rentals = once(rental.select("rental_id", "rental_date", "customer_id"), "rental_id", "rental_date", "rented_at")
    payments = once(payment.select("payment_id", "amount", "payment_date", F.col("rental_id").alias("paid_rental")),
                    "payment_id", "payment_date", "paid_at")
    near = F.expr(f"rental_id = paid_rental AND paid_at >= rented_at - INTERVAL {24 * days} HOURS "
                  f"AND paid_at <= rented_at + INTERVAL {24 * days} HOURS")
    return rentals.join(payments, near, "full_outer").select("rental_id", "rental_date", "customer_id", "payment_id", "amount",
                                                             "payment_date")


def run_rental_payments(spark: SparkSession, rental_dir: str, payment_dir: str, out_dir: str, checkpoint: str,
                        days: int = PAY_WITHIN_DAYS) -> DataFrame:
    """Match what has arrived in both folders; everything that came out so far, see :func:`rental_payments`."""
    matched = rental_payments(read_stream(spark, rental_dir, "rental", files_per_batch=None),
                              read_stream(spark, payment_dir, "payment", files_per_batch=None), days)
    run_available(matched.writeStream.outputMode("append").format("parquet").option("path", out_dir), checkpoint)
    return spark.read.schema(RESULT_DDL).parquet(out_dir)


def paid_and_unpaid(found: DataFrame) -> DataFrame:
    """The rentals, each with its payments in time or with none."""
    return found.where("rental_id IS NOT NULL")


def count_unmatched_payments(found: DataFrame) -> int:
    """How many payments came without a rental near them."""
    return found.where("rental_id IS NULL AND payment_id IS NOT NULL").count()
