import hashlib
import math

import numpy as np
import pytest

from shelfwise.llm.vector_codes import embedding_codes, encode_vectors, learn_codebooks, nearest, transform

SCHEMA = "vec_id long, label int, embedding array<float>"


def by_hand(rows):
    """Codes, errors and codebooks of (id, label, vector) rows by loops over plain integers."""
    rows = [(i, label, [math.floor(4096 * x) for x in v]) for i, label, v in rows
            if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(rows[0][2]) // 8
    parts = {i: [v[p * size:(p + 1) * size] for p in range(8)] for i, _, v in rows}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def assign(i):
        distances = [[sum((a - b) ** 2 for a, b in zip(parts[i][p], entry)) for entry in books[p]] for p in range(8)]
        return [d.index(min(d)) for d in distances], sum(map(min, distances))

    for _ in range(6):
        codes = {i: assign(i)[0] for i in parts}
        for p in range(8):
            for e in range(len(books[p])):
                own = [parts[i][p] for i in parts if codes[i][p] == e]
                if own:
                    books[p][e] = [sum(column) // len(own) for column in zip(*own)]
    errors, totals = {i: assign(i) for i in parts}, {}
    for i, label, _ in rows:
        totals[label] = totals.get(label, 0) + errors[i][1]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, "".join(f"{e:02x}" for e in errors[i][0]), errors[i][1], totals[label], digest)
                  for i, label, _ in rows)


@pytest.mark.parametrize("length,count", [(64, 300), (24, 90), (8, 40), (16, 5)])
def test_codes_equal_loops_over_integers(spark, tmp_path, length, count):
    rng = np.random.default_rng(length)
    rows = [(i * 7 % 1000, [None, 1, 2][i % 3], rng.normal(size=length).round(1).astype(np.float32).tolist())
            for i in range(count)]
    rows += [(2000 + i, 1, rows[3][2]) for i in range(20)]
    rows += [(1, 1, None), (2, 1, []), (3, 1, [float("nan")] * length), (4, 1, [None] + [1.0] * (length - 1)),
             (5, None, [math.inf] * length)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, embedding_codes(spark, str(tmp_path)).collect())) == by_hand(rows)


def test_early_elimination_finds_the_same_entries():
    rng = np.random.default_rng(3)
    for size in (1, 3, 8, 13):
        rows, entries = rng.integers(-9, 9, (500, size)), rng.integers(-9, 9, (16, size))
        entries[5] = entries[11]
        plain = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = nearest(transform(rows), transform(entries))
        assert (found == plain.argmin(axis=1)).all()
        assert (distance == plain.min(axis=1) * transform(rows).shape[1]).all()


def test_sign_changes_grow_along_the_transform():
    signs = transform(np.eye(16, dtype=np.int64)).T
    assert [(np.diff(row) != 0).sum() for row in signs] == list(range(16))


def test_empty_tables_other_lengths_and_own_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    books = learn_codebooks(empty, "vec_id", "embedding")
    assert books is None and encode_vectors(empty, books, "embedding").collect() == []
    vectors = spark.createDataFrame([(1, "a", [0.5] * 10), (2, "b", [1e30] * 10), (3, "c", [1.0] * 9), (2, "d", [0.5] * 10)],
                                    "vec_id long, code string, embedding array<double>")
    books = learn_codebooks(vectors, "vec_id", "embedding")
    found = encode_vectors(vectors, books, "embedding")
    assert found.columns == ["vec_id", "code", "error"]
    assert sorted(r.vec_id for r in found.collect()) == [1, 2, 2] and {r.error for r in found.collect()} == {0}
