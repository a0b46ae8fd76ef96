"""Rental-store analytics: revenue, patrons, copies, genres and data checks.

Conventions: ``rental`` and ``payment`` rows equal in their id are exact copies, so "distinct rentals" is a
de-duplication on the id alone (one shuffle key). Facts are aggregated to the grain of the next join
before joining dimensions, so a hot patron or copy is reduced map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions import count_when, days_between, month_start, normal_name, whole_days_between
from shelfwise.functions.dates import plus_days
from shelfwise.operators.dedup import dedup_copies
from shelfwise.operators.gaps import event_gaps
from shelfwise.operators.joins import anti_join, semi_join
from shelfwise.operators.ranking import arg_max_by_group
from shelfwise.sources.tables import load_tables


def distinct_rentals(rental: DataFrame) -> DataFrame:
    return dedup_copies(rental, ["rental_id"])


def distinct_payments(payment: DataFrame) -> DataFrame:
    return dedup_copies(payment, ["payment_id"])


# ---- genres --------------------------------------------------------------------------------------------

def category_name_collisions(category: DataFrame) -> DataFrame:
    """Genre ids whose names collide once surrounding white space and case are ignored."""
    named = category.select("category_id", "name", normal_name("name").alias("normal_name"))
    shared = (named.groupBy("normal_name").agg(F.count_distinct("category_id").alias("ids"))
              .where(F.col("ids") > 1))
    return named.join(shared, "normal_name", "inner").select("category_id", "name", "normal_name", "ids")


CATEGORY_NAME_COLLISIONS_SQL = r"""
WITH n AS (SELECT category_id, name, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS normal_name FROM category),
     s AS (SELECT normal_name, count(DISTINCT category_id) AS ids FROM n GROUP BY normal_name HAVING count(DISTINCT category_id) > 1)
SELECT n.category_id, n.name, n.normal_name, s.ids FROM n JOIN s USING (normal_name)
"""


def films_without_genre(film: DataFrame, film_category: DataFrame) -> DataFrame:
    """Films that appear in no film_category row."""
    return anti_join(film.select("film_id", "title"), film_category.select("film_id"), "film_id")


FILMS_WITHOUT_GENRE_SQL = """
SELECT film_id, title FROM film f WHERE NOT EXISTS (SELECT 1 FROM film_category fc WHERE fc.film_id = f.film_id)
"""


def actor_genre_counts(film_actor: DataFrame, film_category: DataFrame, category: DataFrame,
                       actor: DataFrame) -> DataFrame:
    """Per actor and genre id, the number of distinct films."""
    pairs_a = semi_join(film_actor.select("actor_id", "film_id").distinct(), actor.select("actor_id"), "actor_id")
    pairs_c = semi_join(film_category.select("film_id", "category_id").distinct(),
                        category.select("category_id"), "category_id")
    return (pairs_a.join(pairs_c, "film_id", "inner")
            .groupBy("actor_id", "category_id").agg(F.count(F.lit(1)).alias("films")))


ACTOR_GENRE_COUNTS_SQL = """
WITH a AS (SELECT DISTINCT actor_id, film_id FROM film_actor WHERE actor_id IN (SELECT actor_id FROM actor)),
     c AS (SELECT DISTINCT film_id, category_id FROM film_category WHERE category_id IN (SELECT category_id FROM category))
SELECT a.actor_id, c.category_id, count(*) AS films FROM a JOIN c USING (film_id) GROUP BY a.actor_id, c.category_id
"""


def monthly_top_category(rental: DataFrame, inventory: DataFrame, film_category: DataFrame,
                         category: DataFrame) -> DataFrame:
    """Per month of rental_date, the genre with the most rentals (ties to the smallest category_id)."""
    per_copy = (distinct_rentals(rental).where(F.col("inventory_id").isNotNull())
                .groupBy(month_start("rental_date").alias("month"), "inventory_id")
                .agg(F.count(F.lit(1)).alias("n")))
    per_film = (per_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
                .groupBy("month", "film_id").agg(F.sum("n").alias("n")))
    genres = film_category.select("film_id", "category_id").distinct()
    per_cat = (per_film.join(genres, "film_id", "inner")
               .groupBy("month", "category_id").agg(F.sum("n").cast("bigint").alias("rentals")))
    best = arg_max_by_group(per_cat, ["month"], "rentals", ["category_id"])
    return (best.join(category.select("category_id", "name"), "category_id", "inner")
            .select("month", "category_id", "name", "rentals"))


MONTHLY_TOP_CATEGORY_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental),
     g AS (SELECT DISTINCT film_id, category_id FROM film_category),
     m AS (SELECT CAST(date_trunc('month', r.rental_date) AS DATE) AS month, g.category_id, count(*) AS rentals
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN g ON g.film_id = i.film_id
           GROUP BY 1, 2),
     b AS (SELECT month, arg_min(category_id, (-rentals, category_id)) AS category_id, max(rentals) AS rentals FROM m GROUP BY month)
SELECT b.month, b.category_id, c.name, b.rentals FROM b JOIN category c ON c.category_id = b.category_id
"""


# ---- revenue -------------------------------------------------------------------------------------------

def payment_stores(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Distinct payments with the store of the paid rental's copy (NULL where a key is NULL or unknown)."""
    rent = distinct_rentals(rental.select("rental_id", "inventory_id"))
    return (distinct_payments(payment)
            .join(rent, "rental_id", "left")
            .join(inventory.select("inventory_id", "store_id"), "inventory_id", "left"))


def store_monthly_revenue(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Payment revenue and number of payments per store and calendar month of payment."""
    return (payment_stores(payment, rental, inventory)
            .groupBy("store_id", month_start("payment_date").alias("month"))
            .agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"), F.count("payment_id").alias("payments")))


STORE_MONTHLY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT rental_id, inventory_id FROM rental)
SELECT i.store_id, CAST(date_trunc('month', p.payment_date) AS DATE) AS month,
       CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue, count(DISTINCT p.payment_id) AS payments
FROM p LEFT JOIN r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
GROUP BY 1, 2
"""


def store_daily_revenue_running(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per store and day: revenue and its running total since 1 January of the same year."""
    daily = (payment_stores(payment, rental, inventory)
             .groupBy("store_id", F.col("payment_date").cast("date").alias("day"))
             .agg(F.sum("amount").alias("revenue")))
    w = (Window.partitionBy("store_id", F.year("day")).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select("store_id", "day", F.col("revenue").cast("decimal(20,2)").alias("revenue"),
                        F.sum("revenue").over(w).cast("decimal(20,2)").alias("ytd"))


STORE_DAILY_REVENUE_RUNNING_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     d AS (SELECT i.store_id, CAST(p.payment_date AS DATE) AS day, sum(p.amount) AS revenue
           FROM p LEFT JOIN r ON r.rental_id = p.rental_id LEFT JOIN inventory i ON i.inventory_id = r.inventory_id
           GROUP BY 1, 2)
SELECT store_id, day, CAST(revenue AS DECIMAL(20,2)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY store_id, year(day) ORDER BY day) AS DECIMAL(20,2)) AS ytd FROM d
"""


def city_revenue(payment: DataFrame, rental: DataFrame, patron: DataFrame) -> DataFrame:
    """Revenue and distinct renting patrons per patron city."""
    per_rental = (distinct_payments(payment).where(F.col("rental_id").isNotNull())
                  .groupBy("rental_id").agg(F.sum("amount").alias("amount")))
    per_customer = (per_rental.join(distinct_rentals(rental.select("rental_id", "customer_id")), "rental_id", "inner")
                    .groupBy("customer_id").agg(F.sum("amount").alias("amount")))
    return (per_customer.join(patron.select("customer_id", "city_id", "city"), "customer_id", "inner")
            .groupBy("city_id").agg(F.min("city").alias("city"),
                                    F.sum("amount").cast("decimal(20,2)").alias("revenue"),
                                    F.count_distinct("customer_id").alias("patrons")))


CITY_REVENUE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT rental_id, customer_id FROM rental)
SELECT pa.city_id, any_value(pa.city) AS city, CAST(sum(p.amount) AS DECIMAL(20,2)) AS revenue,
       count(DISTINCT pa.customer_id) AS patrons
FROM p JOIN r ON r.rental_id = p.rental_id JOIN patron pa ON pa.customer_id = r.customer_id GROUP BY pa.city_id
"""


def actor_revenue_share(payment: DataFrame, rental: DataFrame, inventory: DataFrame, film_actor: DataFrame,
                        actor: DataFrame) -> DataFrame:
    """Each film's revenue split equally among its distinct actors, summed per actor."""
    stores = payment_stores(payment, rental, inventory)  # distinct payments with their copy
    film_rev = (stores.where(F.col("inventory_id").isNotNull())
                .join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
                .groupBy("film_id").agg(F.sum("amount").alias("revenue")))
    pairs = film_actor.select("actor_id", "film_id").distinct()
    n_actors = pairs.groupBy("film_id").agg(F.count(F.lit(1)).alias("n_actors"))
    per_film_share = film_rev.join(n_actors, "film_id", "inner").select(
        "film_id", (F.col("revenue").cast("double") / F.col("n_actors")).alias("portion"))
    per_actor = (pairs.join(per_film_share, "film_id", "left")
                 .groupBy("actor_id").agg(F.count(F.lit(1)).alias("films"),
                                          F.coalesce(F.sum("portion"), F.lit(0.0)).alias("share")))
    return (actor.select("actor_id").join(per_actor, "actor_id", "left")
            .select("actor_id", F.coalesce("films", F.lit(0)).cast("bigint").alias("films"),
                    F.coalesce("share", F.lit(0.0)).alias("share")))


ACTOR_REVENUE_SHARE_SQL = """
WITH p AS (SELECT DISTINCT * FROM payment), r AS (SELECT DISTINCT rental_id, inventory_id FROM rental),
     fr AS (SELECT i.film_id, sum(p.amount) AS revenue FROM p JOIN r ON r.rental_id = p.rental_id
            JOIN inventory i ON i.inventory_id = r.inventory_id GROUP BY i.film_id),
     pa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
     na AS (SELECT film_id, count(*) AS n FROM pa GROUP BY film_id),
     s AS (SELECT pa.actor_id, count(*) AS films, sum(CAST(fr.revenue AS DOUBLE) / na.n) AS share
           FROM pa JOIN na USING (film_id) LEFT JOIN fr USING (film_id) GROUP BY pa.actor_id)
SELECT a.actor_id, CAST(coalesce(s.films, 0) AS BIGINT) AS films, coalesce(s.share, 0.0) AS share
FROM actor a LEFT JOIN s USING (actor_id)
"""


# ---- patrons -------------------------------------------------------------------------------------------

def patron_lifetime_value(patron: DataFrame, rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per patron: distinct rentals, money paid (as payer), first and last rental."""
    rents = (distinct_rentals(rental).groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("rentals"), F.min("rental_date").alias("first_rental"),
                  F.max("rental_date").alias("last_rental")))
    paid = distinct_payments(payment).groupBy("customer_id").agg(F.sum("amount").alias("paid"))
    return (patron.select("customer_id").join(rents, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
                    "first_rental", "last_rental"))


PATRON_LIFETIME_VALUE_SQL = """
WITH r AS (SELECT customer_id, count(DISTINCT rental_id) AS rentals, min(rental_date) AS first_rental,
                  max(rental_date) AS last_rental FROM rental GROUP BY customer_id),
     p AS (SELECT customer_id, sum(amount) AS paid FROM (SELECT DISTINCT * FROM payment) GROUP BY customer_id)
SELECT pa.customer_id, CAST(coalesce(r.rentals, 0) AS BIGINT) AS rentals,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid, r.first_rental, r.last_rental
FROM patron pa LEFT JOIN r USING (customer_id) LEFT JOIN p USING (customer_id)
"""


def patron_rental_gaps(rental: DataFrame) -> DataFrame:
    """Per patron with at least two rentals: count, mean and longest gap in days between rentals."""
    g = event_gaps(distinct_rentals(rental).select("customer_id", "rental_date"), "customer_id", "rental_date")
    return g.where(F.col("n") >= 2).select(
        "customer_id", F.col("n").cast("bigint").alias("rentals"),
        (F.col("sum_gap_days") / (F.col("n") - 1)).alias("mean_gap_days"),
        F.col("max_gap_days").cast("double").alias("max_gap_days"))


PATRON_RENTAL_GAPS_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) customer_id, rental_date FROM rental),
     g AS (SELECT customer_id,
                  (epoch_us(rental_date) - epoch_us(lag(rental_date) OVER (PARTITION BY customer_id ORDER BY rental_date))) / 86400e6 AS gap
           FROM r)
SELECT customer_id, count(*) AS rentals, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM g GROUP BY customer_id HAVING count(*) >= 2
"""


def patron_cohort_retention(patron: DataFrame, rental: DataFrame) -> DataFrame:
    """Share of each signup-month cohort renting in the k-th month after signup (k = 0, 1, ...)."""
    cohorts = patron.select("customer_id", month_start("create_date").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"))
    months = rental.select("customer_id", month_start("rental_date").alias("m")).distinct()
    active = (months.join(cohorts, "customer_id", "inner")
              .withColumn("k", F.months_between("m", "cohort").cast("int"))
              .where(F.col("k") >= 0)
              .groupBy("cohort", "k").agg(F.count_distinct("customer_id").alias("retained")))
    return (active.join(sizes, "cohort", "inner")
            .select("cohort", "k", "size", "retained", (F.col("retained") / F.col("size")).alias("rate")))


PATRON_COHORT_RETENTION_SQL = """
WITH c AS (SELECT customer_id, CAST(date_trunc('month', create_date) AS DATE) AS cohort FROM patron),
     s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort),
     m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', rental_date) AS DATE) AS m FROM rental),
     a AS (SELECT c.cohort, CAST(date_diff('month', c.cohort, m.m) AS INTEGER) AS k, count(DISTINCT c.customer_id) AS retained
           FROM m JOIN c USING (customer_id) WHERE m.m >= c.cohort GROUP BY 1, 2)
SELECT a.cohort, a.k, s.size, a.retained, a.retained / s.size AS rate FROM a JOIN s USING (cohort)
"""


# ---- copies --------------------------------------------------------------------------------------------

def copy_utilization(inventory: DataFrame, rental: DataFrame) -> DataFrame:
    """Per inventory copy: distinct rentals, days out over returned rentals, rentals still open."""
    per_copy = (distinct_rentals(rental).groupBy("inventory_id")
                .agg(F.count(F.lit(1)).alias("rentals"),
                     F.sum(days_between("rental_date", "return_date")).alias("days_out"),
                     count_when(F.col("return_date").isNull()).alias("open_now")))
    return (inventory.select("inventory_id", "store_id", "film_id").join(per_copy, "inventory_id", "left")
            .select("inventory_id", "store_id", "film_id",
                    F.coalesce("rentals", F.lit(0)).cast("bigint").alias("rentals"),
                    F.coalesce("days_out", F.lit(0.0)).alias("days_out"),
                    F.coalesce("open_now", F.lit(0)).cast("bigint").alias("open_now")))


COPY_UTILIZATION_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental),
     c AS (SELECT inventory_id, count(*) AS rentals,
                  sum((epoch_us(return_date) - epoch_us(rental_date)) / 86400e6) AS days_out,
                  count(*) FILTER (WHERE return_date IS NULL) AS open_now FROM r GROUP BY inventory_id)
SELECT i.inventory_id, i.store_id, i.film_id, CAST(coalesce(c.rentals, 0) AS BIGINT) AS rentals,
       coalesce(c.days_out, 0.0) AS days_out, CAST(coalesce(c.open_now, 0) AS BIGINT) AS open_now
FROM inventory i LEFT JOIN c USING (inventory_id)
"""


def overdue_rentals_as_of(rental: DataFrame, inventory: DataFrame, film: DataFrame, moment=None) -> DataFrame:
    """Rentals out past their allowed days at ``moment`` (a timestamp literal or Column).

    Default moment: the latest rental_date in ``rental`` (a scalar subquery, not a driver-side value).
    """
    t = F.col("_t")
    at = moment if moment is not None else rental.select(F.max("rental_date")).scalar()
    at = F.lit(at) if not hasattr(at, "_jc") else at
    rows = (distinct_rentals(rental).select("rental_id", "customer_id", "inventory_id", "rental_date", "return_date")
            .join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
            .join(film.select("film_id", "rental_duration").where(F.col("rental_duration").isNotNull()),
                  "film_id", "inner")
            .withColumn("_t", at.cast("timestamp_ntz"))
            .withColumn("due", plus_days("rental_date", F.col("rental_duration"))))
    overdue = rows.where((F.col("rental_date") <= t)
                         & (F.col("return_date").isNull() | (F.col("return_date") > t))
                         & (F.col("due") < t))
    return overdue.select("rental_id", "customer_id", "film_id", "due",
                          whole_days_between("due", t).alias("days_over"))


OVERDUE_RENTALS_AS_OF_SQL = """
WITH r AS (SELECT DISTINCT ON (rental_id) * FROM rental), t AS (SELECT max(rental_date) AS t FROM rental),
     j AS (SELECT r.rental_id, r.customer_id, i.film_id, r.rental_date, r.return_date,
                  r.rental_date + to_days(f.rental_duration) AS due, t.t
           FROM r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id, t
           WHERE f.rental_duration IS NOT NULL)
SELECT rental_id, customer_id, film_id, due, CAST(floor((epoch_us(t) - epoch_us(due)) / 86400e6) AS INTEGER) AS days_over
FROM j WHERE rental_date <= t AND (return_date IS NULL OR return_date > t) AND due < t
"""


# ---- matching ------------------------------------------------------------------------------------------

def rentals_with_payments(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Every rental row with each of its payments (left join; unpaid rentals keep NULL payment columns)."""
    pay = payment.where(F.col("rental_id").isNotNull()).select("rental_id", "payment_id", "amount", "payment_date")
    return (rental.select("rental_id", "rental_date", "customer_id").join(pay, "rental_id", "left")
            .select("rental_id", "rental_date", "customer_id", "payment_id", "amount", "payment_date"))


RENTALS_WITH_PAYMENTS_SQL = """
SELECT r.rental_id, r.rental_date, r.customer_id, p.payment_id, p.amount, p.payment_date
FROM rental r LEFT JOIN payment p ON p.rental_id = r.rental_id
"""


def payment_reconciliation(rental: DataFrame, payment: DataFrame) -> DataFrame:
    """Per distinct rental: number and sum of its distinct payments, status, and whether a payer differs."""
    # Rentals and payments are summed up together, which keeps one row a rental in memory and sorts nothing. With a given
    # number of tasks Spark doesn't merge them into fewer, larger ones. A payer differs from the renter only if the
    # smallest or the largest does.
    tasks = int(rental.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rented = rental.select("rental_id", F.col("customer_id").alias("renter"), F.lit(True).alias("known"))
    paid = distinct_payments(payment.select("payment_id", "rental_id", "customer_id", "amount").where(F.col("rental_id").isNotNull())
                             .repartition(tasks, "payment_id"))
    both = rented.unionByName(paid.withColumnRenamed("customer_id", "payer"), allowMissingColumns=True).repartition(tasks, "rental_id").groupBy("rental_id").agg(
        F.max("renter").alias("customer_id"), F.max("known").alias("known"), F.count("payment_id").alias("payments"),
        F.sum("amount").alias("paid"), F.min("payer").alias("least"), F.max("payer").alias("most"))
    n = F.col("payments")
    return both.where("known").select(
        "rental_id", "customer_id", "payments",
        F.coalesce("paid", F.lit(0)).cast("decimal(20,2)").alias("paid"),
        F.when(n == 0, "unpaid").when(n == 1, "paid").otherwise("multiple").alias("status"),
        F.coalesce((F.col("least") != F.col("customer_id")) | (F.col("most") != F.col("customer_id")), F.lit(False))
        .alias("payer_differs"))


PAYMENT_RECONCILIATION_SQL = """
WITH r AS (SELECT DISTINCT rental_id, customer_id FROM rental),
     p AS (SELECT p.rental_id, count(DISTINCT p.payment_id) AS payments, sum(p.amount) AS paid,
                  bool_or(p.customer_id <> r.customer_id) AS differs
           FROM (SELECT DISTINCT * FROM payment) p JOIN r ON r.rental_id = p.rental_id GROUP BY p.rental_id)
SELECT r.rental_id, r.customer_id, CAST(coalesce(p.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(p.paid, 0) AS DECIMAL(20,2)) AS paid,
       CASE WHEN coalesce(p.payments, 0) = 0 THEN 'unpaid' WHEN p.payments = 1 THEN 'paid' ELSE 'multiple' END AS status,
       coalesce(p.differs, false) AS payer_differs
FROM r LEFT JOIN p USING (rental_id)
"""


# ---- reference checks ----------------------------------------------------------------------------------

REFERENCES = [
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "patron", "customer_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("payment", "customer_id", "patron", "customer_id"),
    ("shop_order", "product_id", "product", "product_id"),
]


def reference_check(referring: DataFrame, column: str, target: DataFrame, key: str, label: str) -> DataFrame:
    """One row: referring rows, rows with NULL ``column``, rows whose value is missing from ``target.key``."""
    keys = target.select(F.col(key).alias(column)).distinct().withColumn("_hit", F.lit(True))
    # count per referenced value first, so a value held by many rows is one row in the join
    per_value = referring.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    joined = per_value.join(keys, column, "left")
    n = F.col("_n")
    return joined.agg(F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("rows"),
                      F.coalesce(F.sum(F.when(F.col(column).isNull(), n)), F.lit(0)).cast("bigint").alias("nulls"),
                      F.coalesce(F.sum(F.when(F.col(column).isNotNull() & F.col("_hit").isNull(), n)), F.lit(0))
                      .cast("bigint").alias("orphans")
                      ).select(F.lit(label).alias("reference"), "rows", "nulls", "orphans")


def reference_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per reference column: rows, NULL references and references to missing keys."""
    parts = [reference_check(tables[t], c, tables[tt], k, f"{t}.{c}") for t, c, tt, k in REFERENCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENCE_INTEGRITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}.{c}' AS reference, count(*) AS rows, count(*) FILTER (WHERE x.{c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT {k} FROM {tt} WHERE {k} IS NOT NULL)) AS orphans "
    f"FROM {t} x"
    for t, c, tt, k in REFERENCES
)


# ---- jobs ----------------------------------------------------------------------------------------------

def category_name_collisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_name_collisions(load_tables(spark, tables_dir, ["category"])["category"])


def films_without_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film", "film_category"])
    return films_without_genre(t["film"], t["film_category"])


def actor_genre_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film_actor", "film_category", "category", "actor"])
    return actor_genre_counts(t["film_actor"], t["film_category"], t["category"], t["actor"])


def monthly_top_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["rental", "inventory", "film_category", "category"])
    return monthly_top_category(t["rental"], t["inventory"], t["film_category"], t["category"])


def store_monthly_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["payment", "rental", "inventory"])
    return store_monthly_revenue(t["payment"], t["rental"], t["inventory"])


def store_daily_revenue_running_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["payment", "rental", "inventory"])
    return store_daily_revenue_running(t["payment"], t["rental"], t["inventory"])


def city_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["payment", "rental", "patron"])
    return city_revenue(t["payment"], t["rental"], t["patron"])


def actor_revenue_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["payment", "rental", "inventory", "film_actor", "actor"])
    return actor_revenue_share(t["payment"], t["rental"], t["inventory"], t["film_actor"], t["actor"])


def patron_lifetime_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["patron", "rental", "payment"])
    return patron_lifetime_value(t["patron"], t["rental"], t["payment"])


def patron_rental_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patron_rental_gaps(load_tables(spark, tables_dir, ["rental"])["rental"])


def patron_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["patron", "rental"])
    return patron_cohort_retention(t["patron"], t["rental"])


def copy_utilization_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["inventory", "rental"])
    return copy_utilization(t["inventory"], t["rental"])


def overdue_rentals_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["rental", "inventory", "film"])
    return overdue_rentals_as_of(t["rental"], t["inventory"], t["film"])


def rentals_with_payments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["rental", "payment"])
    return rentals_with_payments(t["rental"], t["payment"])


def payment_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["rental", "payment"])
    return payment_reconciliation(t["rental"], t["payment"])


def reference_integrity_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reference_integrity_report(load_tables(
        spark, tables_dir, ["film_category", "film_actor", "inventory", "rental", "payment", "shop_order", "film",
                            "category", "actor", "patron", "product"]))
