import pytest

from shelfwise.plans import rental as m
from tests.compare import assert_same, duck

CASES = [
    (m.category_name_collisions_job, m.CATEGORY_NAME_COLLISIONS_SQL),
    (m.films_without_genre_job, m.FILMS_WITHOUT_GENRE_SQL),
    (m.actor_genre_counts_job, m.ACTOR_GENRE_COUNTS_SQL),
    (m.monthly_top_category_job, m.MONTHLY_TOP_CATEGORY_SQL),
    (m.store_monthly_revenue_job, m.STORE_MONTHLY_REVENUE_SQL),
    (m.store_daily_revenue_running_job, m.STORE_DAILY_REVENUE_RUNNING_SQL),
    (m.city_revenue_job, m.CITY_REVENUE_SQL),
    (m.actor_revenue_share_job, m.ACTOR_REVENUE_SHARE_SQL),
    (m.patron_lifetime_value_job, m.PATRON_LIFETIME_VALUE_SQL),
    (m.patron_rental_gaps_job, m.PATRON_RENTAL_GAPS_SQL),
    (m.patron_cohort_retention_job, m.PATRON_COHORT_RETENTION_SQL),
    (m.copy_utilization_job, m.COPY_UTILIZATION_SQL),
    (m.overdue_rentals_as_of_job, m.OVERDUE_RENTALS_AS_OF_SQL),
    (m.rentals_with_payments_job, m.RENTALS_WITH_PAYMENTS_SQL),
    (m.payment_reconciliation_job, m.PAYMENT_RECONCILIATION_SQL),
    (m.reference_integrity_report_job, m.REFERENCE_INTEGRITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_rental_query_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def test_payments_are_matched_without_a_join(spark, capsys):
    rental = spark.createDataFrame([(1, 5), (2, 5), (3, None), (4, 6)], "rental_id long, customer_id long")
    payment = spark.sql("""SELECT CAST(a AS BIGINT) AS payment_id, CAST(b AS BIGINT) AS rental_id, CAST(c AS BIGINT) AS customer_id,
        CAST(1.5 AS DECIMAL(5,2)) AS amount FROM VALUES (1, 1, 5), (1, 1, 5), (2, 1, 9), (3, 2, 5), (4, 3, 5), (5, 8, 5) AS t(a, b, c)""")
    found = m.payment_reconciliation(rental, payment)
    assert {(r.rental_id, r.payments, float(r.paid), r.status, r.payer_differs) for r in found.collect()} == {
        (1, 2, 3.0, "multiple", True), (2, 1, 1.5, "paid", False), (3, 1, 1.5, "paid", False), (4, 0, 0.0, "unpaid", False)}
    capsys.readouterr()
    m.payment_reconciliation(rental, payment).explain()
    assert "Join" not in capsys.readouterr().out


def test_event_gaps_across_day_slices(spark):
    from shelfwise.operators.gaps import event_gaps
    rows = [(1, "2024-01-01 10:00:00"), (1, "2024-01-01 22:00:00"), (1, "2024-01-03 22:00:00"),
            (1, "2024-01-03 22:00:00"), (2, "2024-05-01 00:00:00")]
    df = spark.createDataFrame(rows, "k int, s string").selectExpr("k", "CAST(s AS TIMESTAMP_NTZ) AS ts")
    got = {r.k: (r.n, r.max_gap_days, r.sum_gap_days) for r in event_gaps(df, "k", "ts").collect()}
    assert got[1] == (4, 2.0, 2.5)
    assert got[2] == (1, None, 0.0)
