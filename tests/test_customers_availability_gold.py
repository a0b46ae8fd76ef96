import pytest

from shelfwise.operators.versions import current_parts, replace_table
from shelfwise.plans import availability, customers, gold
from shelfwise.session import run_dir
from shelfwise.sources.tables import load_tables
from tests.compare import assert_same, duck

CASES = [
    (customers.customer_directory_job, customers.CUSTOMER_DIRECTORY_SQL),
    (customers.products_ordered_together_job, customers.PRODUCTS_ORDERED_TOGETHER_SQL),
    (availability.film_peak_demand_job, availability.FILM_PEAK_DEMAND_SQL),
    (availability.stockout_spells_job, availability.STOCKOUT_SPELLS_SQL),
    (availability.stockout_substitutes_job, availability.STOCKOUT_SUBSTITUTES_SQL),
    (gold.order_fact_table_job, gold.ORDER_FACTS_SQL),
    (gold.rental_fact_table_job, gold.RENTAL_FACTS_SQL),
    (gold.shop_tables_to_silver_job, gold.SHOP_TABLES_TO_SILVER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_substitutes_are_the_best_of_all_pieces_of_a_department(spark, sf001, monkeypatch):
    monkeypatch.setattr(availability, "_PRODUCTS", 3)
    assert_same(availability.stockout_substitutes_job(spark, sf001), duck(sf001), availability.STOCKOUT_SUBSTITUTES_SQL)


def test_a_rental_that_starts_as_another_ends_does_not_overlap_it(spark):
    rentals = spark.sql("""SELECT id AS rental_id, 1L AS inventory_id, CAST(a AS TIMESTAMP_NTZ) AS rental_date,
        CAST(b AS TIMESTAMP_NTZ) AS return_date FROM VALUES (1L, '2024-01-01', '2024-01-03'),
        (2L, '2024-01-03', '2024-01-05'), (3L, '2024-01-04', NULL), (4L, '2024-01-09', '2024-01-08') AS t(id, a, b)""")
    inventory = spark.createDataFrame([(1, 7), (2, 7), (3, 8)], "inventory_id long, film_id long")
    film = spark.createDataFrame([(7,), (8,), (9,)], "film_id long")
    found = {r.film_id: (r.copies, r.peak, str(r.peak_from)) for r in
             availability.film_peak_demand(film, inventory, rentals).collect()}
    assert found == {7: (2, 2, "2024-01-04 00:00:00"), 8: (1, 0, "None")}


def test_a_rerun_replaces_its_date_and_leaves_others(spark, sf0001):
    tables, root = load_tables(spark, sf0001, ["aisle"]), run_dir(spark, "test")
    gold.shop_tables_to_silver(spark, tables, "2026-01-01", root)
    first = current_parts(spark, f"{root}/bronze/aisle/dt=2026-01-01")
    empty = {"aisle": tables["aisle"].limit(0)}
    assert gold.shop_tables_to_silver(spark, empty, "2026-01-02", root).first()[1:] == (0, 0)
    assert gold.shop_tables_to_silver(spark, tables, "2026-01-02", root).first()[1] == tables["aisle"].count()
    assert current_parts(spark, f"{root}/bronze/aisle/dt=2026-01-01") == first
    with pytest.raises(ValueError):
        gold.shop_tables_to_silver(spark, tables, "", root)


def test_a_version_counts_only_once_it_is_complete(spark):
    path = run_dir(spark, "test")
    assert current_parts(spark, path) == {}
    old = replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="stopped"):
        replace_table(spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id"), path)
    assert current_parts(spark, path) == {0: old}
    new = replace_table(spark.range(5), path)
    assert current_parts(spark, path) == {0: new} and spark.read.parquet(old).count() == 3
