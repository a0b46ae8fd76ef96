from collections import defaultdict, deque

import pytest

from shelfwise.plans import sketches
from tests.compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_renters_estimate_within_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    got = {r.film_id: (r.renters, r.rentals) for r in sketches.approx_renters_per_film_job(spark, root).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(root).sql(sketches.RENTERS_PER_FILM_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    errs = [abs(got[k][0] - v[0]) / v[0] for k, v in exact.items()]
    assert all(got[k][1] == v[1] for k, v in exact.items())
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert max(errs) <= 0.15


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_payment_quantiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    con = duck(root)
    amounts = defaultdict(list)
    for staff, amount in con.sql("SELECT staff_id, amount FROM (SELECT DISTINCT * FROM payment)").fetchall():
        amounts[staff].append(amount)
    for r in sketches.approx_payment_quantiles_job(spark, root).collect():
        xs = sorted(amounts[r.staff_id])
        n = len(xs)
        assert r.payments == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_products(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(sketches.approx_heavy_products_job(spark, root), duck(root), sketches.HEAVY_PRODUCTS_SQL)


def _graph(rows):
    by_film = defaultdict(set)
    for actor, film in rows:
        by_film[film].add(actor)
    adj = defaultdict(set)
    for actors in by_film.values():
        for a in actors:
            adj[a] |= actors - {a}
            adj[a] |= set()
    nodes = {a for a, _ in rows}
    return nodes, adj


def _bfs(adj, s):
    dist = {s: 0}
    q = deque([s])
    while q:
        v = q.popleft()
        for u in adj[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                q.append(u)
    return dist


def _rank_brute_force(rows, damping=0.85):
    """Dense power iteration on the co-star matrix weighted by shared films."""
    import numpy as np

    by_film = defaultdict(set)
    for actor, film in rows:
        by_film[film].add(actor)
    weight = defaultdict(int)
    for actors in by_film.values():
        for a in actors:
            for b in actors:
                if a != b:
                    weight[(a, b)] += 1
    ids = sorted({a for a, _ in weight})
    pos = {a: i for i, a in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for (a, b), c in weight.items():
        w[pos[a], pos[b]] = c
    step = w / w.sum(axis=1, keepdims=True)
    n = len(ids)
    score = np.full(n, 1.0 / n)
    for _ in range(10000):
        new = (1 - damping) / n + damping * step.T @ score
        if np.abs(new - score).sum() < 1e-14:
            break
        score = new
    return dict(zip(ids, new))


def _assert_rank(got_df, expected):
    got = {r.actor_id: r.score for r in got_df.collect()}
    assert got.keys() == expected.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(v > 0 for v in got.values())
    assert max(abs(got[k] - v) for k, v in expected.items()) < 1e-9
