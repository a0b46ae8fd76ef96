import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.asof import latest_before
from shelfwise.operators.changes import apply_changes, bag_changes
from shelfwise.operators.intervals import overlapping_pairs
from shelfwise.operators.similar import within_edits
from shelfwise.plans import cube, dumps, matching
from shelfwise.sources.tables import read_table
from tests.compare import assert_same, duck

START = dt.datetime(2024, 1, 1)

CASES = [
    (matching.unassigned_payments_matched_job, matching.UNASSIGNED_PAYMENTS_MATCHED_SQL),
    (matching.double_booked_copies_job, matching.DOUBLE_BOOKED_COPIES_SQL),
    (cube.rental_revenue_cube_job, cube.RENTAL_REVENUE_CUBE_SQL),
    (dumps.rental_dump_changes_job, dumps.RENTAL_DUMP_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    assert_same(job(spark, root), duck(root), sql)


def hours(n):
    return None if n is None else START + dt.timedelta(hours=n)


def test_latest_state_equals_a_loop(spark):
    rng = random.Random(4)
    keys = [None, 1, 1, 1, 1, 2, 3]
    events = [(i, rng.choice(keys), hours(rng.choice([None, *range(0, 200, 3)]))) for i in range(300)]
    states = [(i, rng.choice(keys[:-1]), hours(rng.choice([None, *range(0, 200, 6)]))) for i in range(60)]
    found = latest_before(spark.createDataFrame(events, "event long, k long, at timestamp_ntz"),
                          spark.createDataFrame(states, "state long, k long, since timestamp_ntz"), "k", "at", "since", ["state"])
    expected = []
    for event, k, at in events:
        fitting = [(since, state) for state, key, since in states if None not in (key, since, at) and key == k and since <= at]
        expected.append((event, k, at, max(fitting)[1] if fitting else None))
    assert found.columns == ["event", "k", "at", "state"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == expected


@pytest.mark.parametrize("bin_days", [1, 7])
def test_overlapping_pairs_equal_a_loop(spark, bin_days):
    rng = random.Random(bin_days)
    rows = []
    for i in range(150):
        start = rng.randrange(0, 900, 4)
        rows.append((i, rng.choice([None, 1, 1, 2]), hours(start), hours(rng.choice([None, start - 4, start, start + 4, start + 300]))))
    df = spark.createDataFrame(rows, "id long, k long, a timestamp_ntz, b timestamp_ntz")
    expected = set()
    for i, k, a, b in rows:
        for j, other, c, d in rows:
            spans = k is not None and k == other and (a, i) < (c, j) and (b is None or b > a) and (d is None or d > c)
            if spans and (b is None or b > c):
                expected.add((k, i, j, c, min((x for x in (b, d) if x), default=None)))
    found = [tuple(r) for r in overlapping_pairs(df, "k", "id", "a", "b", bin_days).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_changes_lead_from_one_version_to_the_next(spark, odd):
    rental = read_table(spark, odd, "rental")
    day = rental.select(F.max("rental_date").cast("date")).first()[0]
    old, new = dumps.rental_dump(rental, day - dt.timedelta(days=40)), dumps.rental_dump(rental, day)
    changes = bag_changes(old, new).cache()
    assert {r.s for r in changes.select(F.signum("change").alias("s")).distinct().collect()} == {-1, 1}
    result = apply_changes(old, changes)
    assert result.exceptAll(new).count() == 0 and new.exceptAll(result).count() == 0


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(9)
    left, right = ([None, "", "a", "éé"] + ["".join(rng.choice("abé ") for _ in range(rng.randrange(1, 9))) for _ in range(80)]
                   for _ in range(2))
    found = within_edits(spark.createDataFrame([(x,) for x in left], "l string"), spark.createDataFrame([(x,) for x in right], "r string"),
                         "l", "r", 2)
    expected = {(a, b, edits(a, b)) for a in left for b in right if a is not None and b is not None and edits(a, b) <= 2}
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_rests_of_texts_are_never_broadcast(spark, capsys):
    left, right = (spark.createDataFrame([("some name",), ("another name",)], f"{side} string") for side in "lr")
    within_edits(left.limit(2), right.limit(2), "l", "r", 2).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_people_with_like_names(spark):
    # Names and addresses made up for the test.
    patron = spark.createDataFrame([(1, "Ana", "Ruiz", "a@x.test"), (2, "ANA ", " Ruíz", None), (3, "Bo", "Li", " "), (4, "Ana", "Ruiz", "B@x.test")],
                                   "customer_id long, first_name string, last_name string, email string")
    client = spark.createDataFrame([(7, " ana   ruiz", " A@X.test "), (8, "Anna Ruis", "b@x.test"), (9, "Bo Li", ""), (10, "Carl Orff", None)],
                                   "client_id long, full_name string, email string")
    found = {tuple(r) for r in matching.patron_client_name_matches(patron, client).collect()}
    assert found == {(2, 7, 1), (4, 7, 0), (1, 8, 2), (3, 9, 0)}


def test_names_of_stored_people_equal_all_pairs(spark, odd):
    patrons = {r.customer_id: (" ".join(f"{r.first_name} {r.last_name}".lower().split()), (r.email or "").strip().lower())
               for r in read_table(spark, odd, "patron").collect()}
    clients = {r.client_id: (" ".join(r.full_name.lower().split()), (r.email or "").strip().lower())
               for r in read_table(spark, odd, "client").collect()}
    expected = set()
    for i, (name, email) in patrons.items():
        for j, (other, mail) in clients.items():
            if abs(len(name) - len(other)) <= 2 and not (email and email == mail) and len(set(name) ^ set(other)) <= 4:
                distance = edits(name, other)
                if distance <= 2:
                    expected.add((i, j, distance))
    assert {tuple(r) for r in matching.patron_client_name_matches_job(spark, odd).collect()} == expected
