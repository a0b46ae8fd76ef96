"""The seven rental-store reports, plus their alternative formulations.

Every report is a lazy DataFrame plan. Aggregates are computed before joining to descriptive dimensions
(names), so the large fact tables are reduced map-side first; global top-N uses per-partition heaps and
top-k-with-ties joins back at most k values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import contains_text, count_when, starts_with_ci
from shelfwise.operators.dedup import union_branches
from shelfwise.operators.joins import anti_join, semi_join
from shelfwise.operators.ranking import arg_max, top_k_with_ties, top_n
from shelfwise.sources.tables import load_tables


def films_per_category(film: DataFrame, film_category: DataFrame, category: DataFrame) -> DataFrame:
    """Number of film-genre link rows per genre id (repeated links count), largest first."""
    links = semi_join(film_category.select("film_id", "category_id"), film.select("film_id"), "film_id")
    counts = links.groupBy("category_id").agg(F.count(F.lit(1)).alias("cnt"))
    out = counts.join(category.select("category_id", "name"), "category_id", "inner")
    return out.select("category_id", "name", "cnt").orderBy(F.col("cnt").desc(), F.col("category_id"))


FILMS_PER_CATEGORY_SQL = """
SELECT c.category_id, c.name, count(*) AS cnt
FROM film_category fc JOIN film f ON f.film_id = fc.film_id JOIN category c ON c.category_id = fc.category_id
GROUP BY c.category_id, c.name ORDER BY cnt DESC, c.category_id
"""


def top_actors_by_rental_days(actor: DataFrame, film_actor: DataFrame, film: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` actors with the largest sum of their films' rental_duration over all their links."""
    per_actor = (film_actor.select("actor_id", "film_id")
                 .join(film.select("film_id", "rental_duration"), "film_id", "inner")
                 .groupBy("actor_id").agg(F.sum("rental_duration").cast("bigint").alias("duration")))
    named = per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id", "inner")
    return top_n(named.select("actor_id", "first_name", "last_name", "duration"),
                 [F.col("duration").desc_nulls_last(), F.col("actor_id")], n)


TOP_ACTORS_BY_RENTAL_DAYS_SQL = """
SELECT a.actor_id, a.first_name, a.last_name, CAST(sum(f.rental_duration) AS BIGINT) AS duration
FROM film_actor fa JOIN actor a ON a.actor_id = fa.actor_id JOIN film f ON f.film_id = fa.film_id
GROUP BY a.actor_id, a.first_name, a.last_name
ORDER BY duration DESC NULLS LAST, a.actor_id LIMIT 10
"""


def revenue_by_film(payment: DataFrame, rental: DataFrame, inventory: DataFrame) -> DataFrame:
    """Sum of payment.amount per film over payment ⋈ rental ⋈ inventory, every row as it stands."""
    by_copy = (payment.select("rental_id", "amount")
               .join(rental.select("rental_id", "inventory_id"), "rental_id", "inner")
               .groupBy("inventory_id").agg(F.sum("amount").alias("amount")))
    return (by_copy.join(inventory.select("inventory_id", "film_id"), "inventory_id", "inner")
            .groupBy("film_id").agg(F.sum("amount").alias("amount")))


def top_category_by_revenue(tables: dict[str, DataFrame]) -> DataFrame:
    """The genre name (exactly as stored) with the most payment money; tie to the smallest name."""
    t = tables
    by_film = revenue_by_film(t["payment"], t["rental"], t["inventory"])
    by_film = semi_join(by_film, t["film"].select("film_id"), "film_id")
    by_cat = (by_film.join(t["film_category"].select("film_id", "category_id"), "film_id", "inner")
              .groupBy("category_id").agg(F.sum("amount").alias("amount")))
    by_name = (by_cat.join(t["category"].select("category_id", "name"), "category_id", "inner")
               .groupBy("name").agg(F.sum("amount").alias("amount")))
    out = by_name.select("name", F.round("amount", 2).cast("decimal(20,2)").alias("amount"))
    return arg_max(out, "amount", ["name"]).select("name", "amount")


TOP_CATEGORY_BY_REVENUE_SQL = """
SELECT c.name, CAST(round(sum(p.amount), 2) AS DECIMAL(20,2)) AS amount
FROM payment p JOIN rental r ON r.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN film_category fc ON fc.film_id = f.film_id
JOIN category c ON c.category_id = fc.category_id
GROUP BY c.name ORDER BY amount DESC, c.name LIMIT 1
"""


def films_without_copies(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films no inventory row points to (NOT EXISTS form; NULL inventory keys match nothing)."""
    return anti_join(film.select("film_id", "title"), inventory.select("film_id"), "film_id")


FILMS_WITHOUT_COPIES_SQL = """
SELECT f.film_id, f.title FROM film f LEFT JOIN inventory i ON i.film_id = f.film_id WHERE i.film_id IS NULL
"""


def films_not_in_inventory(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films whose id is ``NOT IN`` the inventory film ids, with three-valued logic."""
    return anti_join(film.select("film_id", "title"), inventory.select("film_id"), "film_id", null_aware=True)


FILMS_NOT_IN_INVENTORY_SQL = """
SELECT f.film_id, f.title FROM film f WHERE f.film_id NOT IN (SELECT film_id FROM inventory)
"""


def films_with_copies(film: DataFrame, inventory: DataFrame) -> DataFrame:
    """Films with at least one inventory copy, each once."""
    return semi_join(film.select("film_id", "title"), inventory.select("film_id"), "film_id")


FILMS_WITH_COPIES_SQL = """
SELECT f.film_id, f.title FROM film f WHERE EXISTS (SELECT 1 FROM inventory i WHERE i.film_id = f.film_id)
"""


def children_actor_counts(category: DataFrame, film_category: DataFrame, film_actor: DataFrame,
                          actor: DataFrame, genre: str = "Children") -> DataFrame:
    """Per actor, the number of joined link rows in the genre named exactly ``genre``."""
    cats = category.where(F.col("name") == F.lit(genre)).select("category_id")
    films = film_category.select("film_id", "category_id").join(cats, "category_id", "inner")
    per_actor = (film_actor.select("actor_id", "film_id").join(films.select("film_id"), "film_id", "inner")
                 .groupBy("actor_id").agg(F.count(F.lit(1)).alias("cnt")))
    return per_actor.join(actor.select("actor_id", "first_name", "last_name"), "actor_id", "inner")


def children_top_actors_ranked(tables: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """Actors with the ``k`` highest counts in the genre, ties kept, with their dense rank."""
    t = tables
    counts = children_actor_counts(t["category"], t["film_category"], t["film_actor"], t["actor"])
    out = top_k_with_ties(counts, "cnt", k, with_rank=True)
    return (out.select("actor_id", "first_name", "last_name", "cnt", "rank")
            .orderBy(F.col("cnt").desc(), F.col("actor_id")))


CHILDREN_COUNTS_CTE = """
WITH a AS (
  SELECT ac.actor_id, ac.first_name, ac.last_name, count(*) AS cnt
  FROM category c JOIN film_category fc ON fc.category_id = c.category_id
  JOIN film_actor fa ON fa.film_id = fc.film_id JOIN actor ac ON ac.actor_id = fa.actor_id
  WHERE c.name = 'Children'
  GROUP BY ac.actor_id, ac.first_name, ac.last_name)
"""

CHILDREN_TOP_ACTORS_RANKED_SQL = CHILDREN_COUNTS_CTE + """
SELECT * FROM (SELECT actor_id, first_name, last_name, cnt,
                      CAST(dense_rank() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank FROM a) t
WHERE rank <= 3 ORDER BY cnt DESC, actor_id
"""


def children_top_actors_by_values(tables: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """Same actors as :func:`children_top_actors_ranked`, chosen by the ``k`` largest distinct counts."""
    t = tables
    counts = children_actor_counts(t["category"], t["film_category"], t["film_actor"], t["actor"])
    out = top_k_with_ties(counts, "cnt", k, with_rank=False)
    return out.select("actor_id", "first_name", "last_name", "cnt").orderBy(F.col("cnt").desc(), F.col("actor_id"))


CHILDREN_TOP_ACTORS_BY_VALUES_SQL = CHILDREN_COUNTS_CTE + """
SELECT actor_id, first_name, last_name, cnt FROM a
WHERE cnt IN (SELECT DISTINCT cnt FROM a ORDER BY cnt DESC LIMIT 3) ORDER BY cnt DESC, actor_id
"""


def city_active_patrons(patron: DataFrame) -> DataFrame:
    """Per city, active (active = 1) and inactive (active = 0) patrons; NULL counts in neither."""
    out = patron.groupBy("city_id").agg(
        F.min("city").alias("city"),
        count_when(F.col("active") == 1).alias("active_users"),
        count_when(F.col("active") == 0).alias("inactive_users"),
    )
    return out.orderBy(F.col("inactive_users").desc(), F.col("city"), F.col("city_id"))


CITY_ACTIVE_PATRONS_SQL = """
SELECT city_id, any_value(city) AS city,
       CAST(sum(CASE WHEN active = 1 THEN 1 ELSE 0 END) AS BIGINT) AS active_users,
       CAST(sum(CASE WHEN active = 0 THEN 1 ELSE 0 END) AS BIGINT) AS inactive_users
FROM patron GROUP BY city_id ORDER BY inactive_users DESC, city, city_id
"""

A_GROUP = 'cities with "a"'
DASH_GROUP = 'cities with "-"'


def city_group_flags(patron: DataFrame) -> DataFrame:
    """Patrons with the two city tests: lower-cased name starts with 'a', name contains '-'."""
    return patron.where(F.col("city").isNotNull()).select(
        "customer_id", "city",
        starts_with_ci("city", "a").alias("starts_a"),
        contains_text("city", "-").alias("has_dash"),
    )


def patrons_in_city_groups(patron: DataFrame) -> DataFrame:
    """Patrons whose city starts with 'a' in any case or contains a dash."""
    return city_group_flags(patron).where(F.col("starts_a") | F.col("has_dash"))


PATRONS_IN_CITY_GROUPS_SQL = """
SELECT customer_id, city, lower(city) LIKE 'a%' AS starts_a, city LIKE '%-%' AS has_dash
FROM patron WHERE lower(city) LIKE 'a%' OR city LIKE '%-%'
"""


def top_category_in_city_groups(tables: dict[str, DataFrame]) -> DataFrame:
    """For the 'a' cities and the '-' cities, the genre with the most summed rental days of rented films."""
    t = tables
    patrons = patrons_in_city_groups(t["patron"]).select("customer_id", "starts_a", "has_dash")
    # rentals of patrons in either group, reduced to per-copy counts before the dimension joins
    # reduce rentals to (patron, copy) counts first: a patron holding many rentals shrinks map-side
    pairs = (t["rental"].where(F.col("inventory_id").isNotNull())
             .groupBy("customer_id", "inventory_id").agg(F.count(F.lit(1)).alias("n")))
    per_copy = (pairs.join(patrons, "customer_id", "inner")
                .groupBy("inventory_id")
                .agg(F.sum(F.when(F.col("starts_a"), F.col("n")).otherwise(0)).alias("n_a"),
                     F.sum(F.when(F.col("has_dash"), F.col("n")).otherwise(0)).alias("n_d")))
    per_film = (per_copy.join(t["inventory"].select("inventory_id", "film_id"), "inventory_id", "inner")
                .groupBy("film_id").agg(F.sum("n_a").alias("n_a"), F.sum("n_d").alias("n_d"))
                .join(t["film"].select("film_id", "rental_duration"), "film_id", "inner")
                .select("film_id",
                        (F.col("n_a") * F.coalesce(F.col("rental_duration"), F.lit(0))).alias("a"),
                        (F.col("n_d") * F.coalesce(F.col("rental_duration"), F.lit(0))).alias("d")))
    per_cat = (per_film.join(t["film_category"].select("film_id", "category_id"), "film_id", "inner")
               .groupBy("category_id").agg(F.sum("a").cast("bigint").alias("a_amount"),
                                           F.sum("d").cast("bigint").alias("dash_amount"))
               .join(t["category"].select("category_id", "name"), "category_id", "inner"))
    branch_a = arg_max(per_cat.withColumnRenamed("a_amount", "amount"), "amount", ["name", "category_id"])
    branch_d = arg_max(per_cat.withColumnRenamed("dash_amount", "amount"), "amount", ["name", "category_id"])
    return union_branches(branch_a.select("name", "amount", F.lit(A_GROUP).alias("details")),
                          branch_d.select("name", "amount", F.lit(DASH_GROUP).alias("details")), distinct=True)


TOP_CATEGORY_IN_CITY_GROUPS_SQL = """
WITH k AS (
  SELECT c.category_id, c.name,
         CAST(sum(CASE WHEN lower(p.city) LIKE 'a%' THEN coalesce(f.rental_duration, 0) ELSE 0 END) AS BIGINT) AS a,
         CAST(sum(CASE WHEN p.city LIKE '%-%' THEN coalesce(f.rental_duration, 0) ELSE 0 END) AS BIGINT) AS d
  FROM rental r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
  JOIN film_category fc ON fc.film_id = f.film_id JOIN category c ON c.category_id = fc.category_id
  JOIN patron p ON p.customer_id = r.customer_id
  WHERE lower(p.city) LIKE 'a%' OR p.city LIKE '%-%'
  GROUP BY c.category_id, c.name)
(SELECT name, a AS amount, 'cities with "a"' AS details FROM k ORDER BY a DESC, name, category_id LIMIT 1)
UNION ALL
(SELECT name, d AS amount, 'cities with "-"' AS details FROM k ORDER BY d DESC, name, category_id LIMIT 1)
"""


def report_suite(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven reports over one set of tables."""
    t = tables
    return {
        "films_per_category": films_per_category(t["film"], t["film_category"], t["category"]),
        "top_actors_by_rental_days": top_actors_by_rental_days(t["actor"], t["film_actor"], t["film"]),
        "top_category_by_revenue": top_category_by_revenue(t),
        "films_without_copies": films_without_copies(t["film"], t["inventory"]),
        "children_top_actors_ranked": children_top_actors_ranked(t),
        "city_active_patrons": city_active_patrons(t["patron"]),
        "top_category_in_city_groups": top_category_in_city_groups(t),
    }


# ---- jobs: (spark, tables_dir) -> DataFrame -------------------------------------------------------------

def films_per_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film", "film_category", "category"])
    return films_per_category(t["film"], t["film_category"], t["category"])


def top_actors_by_rental_days_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["actor", "film_actor", "film"])
    return top_actors_by_rental_days(t["actor"], t["film_actor"], t["film"])


def top_category_by_revenue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_by_revenue(load_tables(
        spark, tables_dir, ["payment", "rental", "inventory", "film", "film_category", "category"]))


def films_without_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film", "inventory"])
    return films_without_copies(t["film"], t["inventory"])


def films_not_in_inventory_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film", "inventory"])
    return films_not_in_inventory(t["film"], t["inventory"])


def films_with_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir, ["film", "inventory"])
    return films_with_copies(t["film"], t["inventory"])


def children_top_actors_ranked_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return children_top_actors_ranked(load_tables(spark, tables_dir, ["category", "film_category", "film_actor", "actor"]))


def children_top_actors_by_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return children_top_actors_by_values(load_tables(spark, tables_dir, ["category", "film_category", "film_actor", "actor"]))


def city_active_patrons_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_active_patrons(load_tables(spark, tables_dir, ["patron"])["patron"])


def patrons_in_city_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patrons_in_city_groups(load_tables(spark, tables_dir, ["patron"])["patron"])


def top_category_in_city_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_category_in_city_groups(load_tables(
        spark, tables_dir, ["rental", "inventory", "film", "film_category", "category", "patron"]))


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: row count and an order-independent hash of the rows (sum of 64-bit row hashes)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.lit(0))
                  .cast("decimal(38,0)").cast("string").alias("fingerprint"))


def report_suite_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump the rental-store tables as database-style CSV, register the dumps as views and run the seven
    reports over them. One row per report: its row count and a fingerprint of its rows."""
    from shelfwise.session import run_dir
    from shelfwise.sources.csv import read_copy_csv, write_copy_csv
    from shelfwise.sources.tables import RENTAL_TABLES, TABLES, register_tables

    root = run_dir(spark, "dumps")
    tables = load_tables(spark, tables_dir, RENTAL_TABLES)
    for name, df in tables.items():
        write_copy_csv(df, f"{root}/{name}")
    dumps = register_tables(spark, {name: read_copy_csv(spark, f"{root}/{name}", TABLES[name].schema)
                                    for name in RENTAL_TABLES})
    views = {name: spark.table(name) for name in dumps}
    parts = [fingerprint(df).select(F.lit(name).alias("report"), "rows", "fingerprint")
             for name, df in report_suite(views).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
