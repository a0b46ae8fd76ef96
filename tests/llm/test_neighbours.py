import numpy as np

from shelfwise.llm import neighbours
from shelfwise.llm.neighbours import nearest_neighbours


def brute_force(ids, points, query, k=10):
    distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if i != query][:k]
    return [(int(ids[i]), float(distance[i])) for i in order]


def searched(spark, rows, queries, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = nearest_neighbours(frame, frame.where(f"vec_id in ({queries})"), **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_few_vectors_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((40, 4)).astype(np.float32)
    points[5:20] = points[5]  # ties
    odd = [(100, None, "x"), (101, [0.0] * 4, "x"), (102, [float("nan")] + [1.0] * 3, "x"), (103, [None] + [1.0] * 3, "x"),
           (104, [float("inf")] + [1.0] * 3, "x"), (None, [1.0] * 4, "x"), (105, [1.0], "x"), (106, [], "x")]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + odd
    found = searched(spark, rows, "0, 7, 100, 101, 102, 103, 104, 105")
    wide = points.astype(np.float64)
    assert found == {q: brute_force(np.arange(40), wide, q) for q in (0, 7)}
    assert searched(spark, rows[:4], "0")[0] == brute_force(np.arange(4), wide[:4], 0)
    assert searched(spark, rows[:1], "0") == searched(spark, odd, "100") == searched(spark, [], "0") == {}


def test_forest_finds_most_neighbours_among_many_copies(spark):
    rng = np.random.default_rng(4)
    points = rng.standard_normal((9000, 8)).astype(np.float32)
    points[6000:] = points[0]
    found = searched(spark, [(i, p.tolist(), "x") for i, p in enumerate(points)], ", ".join(map(str, range(0, 9000, 100))))
    wide, hits = points.astype(np.float64), 0
    for query in range(0, 9000, 100):
        true = brute_force(np.arange(9000), wide, query)
        hits += len(set(true) & set(found[query]))
        if query >= 6000 or query == 0:
            assert found[query] == true
    assert hits >= 0.9 * 900


def test_rare_vectors_among_copies_get_all_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_CELL_VECTORS", 50)
    points = np.random.default_rng(5).standard_normal((3000, 8)).astype(np.float32)
    points[30:] = points[30]
    found = searched(spark, [(i, p.tolist(), "x") for i, p in enumerate(points)], ", ".join(map(str, [*range(5), *range(30, 1000)])))
    assert [len(found[query]) for query in (*range(5), 30, 999)] == [10] * 7
