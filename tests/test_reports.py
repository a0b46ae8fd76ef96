import pytest

from shelfwise.plans import reports as r
from tests.compare import assert_same, duck

CASES = [
    (r.films_per_category_job, r.FILMS_PER_CATEGORY_SQL, True),
    (r.top_actors_by_rental_days_job, r.TOP_ACTORS_BY_RENTAL_DAYS_SQL, True),
    (r.top_category_by_revenue_job, r.TOP_CATEGORY_BY_REVENUE_SQL, True),
    (r.films_without_copies_job, r.FILMS_WITHOUT_COPIES_SQL, False),
    (r.films_not_in_inventory_job, r.FILMS_NOT_IN_INVENTORY_SQL, False),
    (r.films_with_copies_job, r.FILMS_WITH_COPIES_SQL, False),
    (r.children_top_actors_ranked_job, r.CHILDREN_TOP_ACTORS_RANKED_SQL, True),
    (r.children_top_actors_by_values_job, r.CHILDREN_TOP_ACTORS_BY_VALUES_SQL, True),
    (r.city_active_patrons_job, r.CITY_ACTIVE_PATRONS_SQL, True),
    (r.patrons_in_city_groups_job, r.PATRONS_IN_CITY_GROUPS_SQL, False),
    (r.top_category_in_city_groups_job, r.TOP_CATEGORY_IN_CITY_GROUPS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_sql(spark, request, which, job, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql, ordered=ordered)


def test_not_in_with_null_key_is_empty(spark):
    film = spark.createDataFrame([(1, "A"), (2, "B")], "film_id bigint, title string")
    inv = spark.createDataFrame([(10, 1), (11, None)], "inventory_id bigint, film_id bigint")
    assert r.films_not_in_inventory(film, inv).count() == 0
    assert sorted(x.film_id for x in r.films_without_copies(film, inv).collect()) == [2]


def test_top_k_with_ties_keeps_all_tied_rows(spark):
    from shelfwise.operators.ranking import top_k_with_ties
    df = spark.createDataFrame([(i, c) for i, c in enumerate([5, 5, 4, 3, 3, 2])], "id int, cnt int")
    ranked = top_k_with_ties(df, "cnt", 3).orderBy("id").collect()
    assert [(x.id, x.rank) for x in ranked] == [(0, 1), (1, 1), (2, 2), (3, 3), (4, 3)]
    assert top_k_with_ties(df, "cnt", 3, with_rank=False).count() == 5


def test_arg_max_tie_goes_to_smallest_name(spark):
    from shelfwise.operators.ranking import arg_max, arg_max_by_group
    df = spark.createDataFrame([("b", 5, 1), ("a", 5, 1), ("c", 4, 1), ("z", None, 2)], "name string, v int, g int")
    assert arg_max(df, "v", ["name"]).collect()[0].name == "a"
    got = {x.g: (x.name, x.v) for x in arg_max_by_group(df, ["g"], "v", ["name"]).collect()}
    assert got == {1: ("a", 5), 2: ("z", None)}


def test_report_suite_over_dumps_equals_reports_over_tables(spark, odd):
    from shelfwise.sources.tables import RENTAL_TABLES, load_tables
    got = {x.report: (x.rows, x.fingerprint) for x in r.report_suite_from_dumps(spark, odd).collect()}
    direct = r.report_suite(load_tables(spark, odd, RENTAL_TABLES))
    want = {name: tuple(r.fingerprint(df).first()) for name, df in direct.items()}
    assert got == want
    assert all(v[0] > 0 for v in got.values())
