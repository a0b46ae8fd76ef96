import pytest

from shelfwise.plans import quality as m
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [(m.late_rental_arrivals_job, m.LATE_RENTAL_ARRIVALS_SQL),
                                     (m.rental_validation_quarantine_job, m.RENTAL_VALIDATION_QUARANTINE_SQL)])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quality_job_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)
