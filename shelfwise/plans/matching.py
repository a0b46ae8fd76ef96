"""Records that belong together though no key says so: stray payments, double bookings, one person in both businesses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import normal_name
from shelfwise.operators.asof import latest_before
from shelfwise.operators.intervals import overlapping_pairs
from shelfwise.operators.joins import anti_join, semi_join
from shelfwise.operators.similar import within_edits
from shelfwise.plans.rental import distinct_payments, distinct_rentals
from shelfwise.sources.tables import load_tables

NAME_EDITS = 2


def unassigned_payments_matched(payment: DataFrame, rental: DataFrame) -> DataFrame:
    """Each payment that names no known rental, with the payer's latest rental up to then; NULL if there is none."""
    rentals = distinct_rentals(rental).select("rental_id", "customer_id", "rental_date")
    stray = anti_join(distinct_payments(payment), rentals, "rental_id").select("payment_id", "customer_id", "amount", "payment_date")
    payers = semi_join(rentals, stray.select("customer_id"), "customer_id")
    return latest_before(stray, payers.withColumn("latest", F.struct("rental_date", "rental_id")), "customer_id", "payment_date",
                         "rental_date", ["latest"]).select(*stray.columns, "latest.rental_id", "latest.rental_date")


UNASSIGNED_PAYMENTS_MATCHED_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id, rental_date FROM rental),
     p AS (SELECT DISTINCT payment_id, customer_id, amount, payment_date FROM payment
           WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental))
SELECT p.payment_id, p.customer_id, p.amount, p.payment_date, arg_max(r.rental_id, (r.rental_date, r.rental_id)) AS rental_id,
       max(r.rental_date) AS rental_date
FROM p LEFT JOIN r ON r.customer_id = p.customer_id AND r.rental_date <= p.payment_date GROUP BY ALL
"""


def double_booked_copies(rental: DataFrame) -> DataFrame:
    """Pairs of rentals that had one inventory copy out at the same moment; a rental without return is still out."""
    pairs = overlapping_pairs(distinct_rentals(rental), "inventory_id", "rental_id", "rental_date", "return_date")
    return pairs.toDF("inventory_id", "first_rental", "second_rental", "overlap_from", "overlap_to")


DOUBLE_BOOKED_COPIES_SQL = """
WITH r AS (SELECT DISTINCT * FROM rental WHERE inventory_id IS NOT NULL AND (return_date IS NULL OR return_date > rental_date))
SELECT a.inventory_id, a.rental_id AS first_rental, b.rental_id AS second_rental, b.rental_date AS overlap_from,
       CASE WHEN a.return_date < b.return_date OR b.return_date IS NULL THEN a.return_date ELSE b.return_date END AS overlap_to
FROM r a JOIN r b ON a.inventory_id = b.inventory_id AND (a.rental_date, a.rental_id) < (b.rental_date, b.rental_id)
     AND (a.return_date IS NULL OR a.return_date > b.rental_date)
"""


def _email(column: str) -> Column:
    return F.nullif(normal_name(column), F.lit(""))


def patron_client_name_matches(patron: DataFrame, client: DataFrame, edits: int = NAME_EDITS) -> DataFrame:
    """Patrons and clients whose names are at most ``edits`` characters apart, unless they share an email.

    Names are compared in lower case with single blanks. Similar names are found among distinct ones, so a common name is
    compared once, however many people have it.
    """
    patrons = patron.select("customer_id", normal_name(F.concat_ws(" ", "first_name", "last_name"), True).alias("patron_name"),
                            _email("email").alias("patron_email"))
    clients = client.select("client_id", normal_name("full_name", True).alias("client_name"), _email("email").alias("client_email"))
    alike = within_edits(patrons, clients, "patron_name", "client_name", edits)
    same_email = F.coalesce(F.col("patron_email") == F.col("client_email"), F.lit(False))
    return (alike.join(patrons, "patron_name").join(clients, "client_name").where(~same_email)
            .select("customer_id", "client_id", "distance"))


def unassigned_payments_matched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["payment", "rental"])
    return unassigned_payments_matched(t["payment"], t["rental"])


def double_booked_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_booked_copies(load_tables(spark, tables_dir, ["rental"])["rental"])


def patron_client_name_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["patron", "client"])
    return patron_client_name_matches(t["patron"], t["client"])
