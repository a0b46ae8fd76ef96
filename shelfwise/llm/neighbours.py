"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space by random directions until its cells hold few vectors. A query walks all trees through
one priority queue: cells whose borders are nearest come first. The vectors of the cells it visits are compared
with it exactly. How many cells a query visits is measured: sample queries are answered by brute force, and the
least number that finds the wished share of their neighbours holds for all. A query whose cells hold too few vectors
goes on until those it visited in one tree hold enough.

Vectors are shuffled to their cells, and queries to the cells they visit; large cells are split, so copies of one
vector, which no direction separates, are spread over many tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

TREES = 4
RECALL = 0.97
#: Vectors that the directions' thresholds are fitted on, and queries answered by brute force, at most.
SAMPLE_VECTORS = 50_000
SAMPLE_QUERIES = 200
_CELL_VECTORS = 2000
_MOST_LEVELS = 12
_PART_VECTORS = 8000
_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
_FOUND_DDL = "query_id long, vec_id long, score double"


class Forest:
    """Complete binary trees of ``levels`` levels; node n of a tree has the children 2n + 1 and 2n + 2."""

    def __init__(self, sample: np.ndarray, trees: int, levels: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        inner = (1 << levels) - 1
        self.levels, self.trees = levels, trees
        self.directions = rng.standard_normal((trees, inner, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.thresholds = np.zeros((trees, inner))
        for tree in range(trees):
            node = np.zeros(len(sample), np.int64)
            for level in range(levels):
                for at in range((1 << level) - 1, (2 << level) - 1):
                    rows = np.flatnonzero(node == at)
                    if len(rows):
                        place = sample[rows] @ self.directions[tree, at]
                        self.thresholds[tree, at] = np.median(place)
                        node[rows] = 2 * at + 1 + (place > self.thresholds[tree, at])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The cell of each vector in each tree; numbers run over all trees."""
        inner = (1 << self.levels) - 1
        out = np.empty((len(vectors), self.trees), np.int64)
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.levels):
                place = np.einsum("ij,ij->i", vectors, self.directions[tree, node])
                node = 2 * node + 1 + (place > self.thresholds[tree, node])
            out[:, tree] = node - inner + (tree << self.levels)
        return out

    def visits(self, query: np.ndarray, most: int, sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``most`` cells by the largest distance to a border that had to be crossed.

        With the ``sizes`` of all cells, more are visited until those of one tree hold ``least`` vectors.
        """
        inner, out = (1 << self.levels) - 1, []
        places = self.directions @ query - self.thresholds
        queue = [(0.0, tree, 0) for tree in range(self.trees)]
        held = [0] * self.trees
        while queue and (len(out) < most or sizes is not None and max(held) < least):
            crossed, tree, node = heapq.heappop(queue)
            while node < inner:
                place = places[tree, node]
                near = 2 * node + 1 + int(place > 0)
                heapq.heappush(queue, (max(crossed, abs(place)), tree, 4 * node + 3 - near))
                node = near
            out.append(node - inner + (tree << self.levels))
            if sizes is not None:
                held[tree] += int(sizes[out[-1]])
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[tuple]:
    """For each query its ``k`` nearest others of ``vectors``: (query id, vector id, distance), ties to small ids."""
    out = []
    squares = np.einsum("ij,ij->i", vectors, vectors)
    for start in range(0, len(queries), 256):
        part = queries[start:start + 256]
        rough = squares + np.einsum("ij,ij->i", part, part)[:, None] - 2 * part @ vectors.T
        rough[query_ids[start:start + 256, None] == ids] = np.inf
        last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        slack = 1e-9 * (1 + squares.max() + np.einsum("ij,ij->i", part, part))
        for row, (query_id, query) in enumerate(zip(query_ids[start:start + 256].tolist(), part, strict=True)):
            near = np.flatnonzero((rough[row] <= last[row] + slack[row]) & np.isfinite(rough[row]))
            score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
            order = np.lexsort((ids[near], score))[:k]
            out += [(query_id, i, s) for i, s in zip(ids[near][order].tolist(), score[order].tolist(), strict=True)]
    return out


def _best(rows: list[tuple], k: int) -> list[tuple]:
    """The ``k`` nearest of each query; a vector that several trees found counts once."""
    out, seen, last = [], 0, None
    for row in sorted(set(rows), key=lambda row: (row[0], row[2], row[1])):
        seen = seen + 1 if row[0] == last else 1
        last = row[0]
        if seen <= k:
            out.append(row)
    return out


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*rows), _FOUND, strict=True)], schema=_FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    """Merge what tasks found: query_id, rank, vec_id, score."""
    best = found.distinct().groupBy("query_id").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "at")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "at.vec_id", "at.score")


def _brute_force(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """The exact neighbours of a bounded number of queries among all vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            if batch.num_rows:
                rows = _best(rows + nearest(query_ids, queries, batch.column(0).to_numpy(), _matrix(batch.column(1)), k), k)
        if rows:
            yield _batch(rows)

    return [tuple(r) for r in _top(vectors.select("vec_id", "vector").mapInArrow(run, _FOUND_DDL), k).select(
        "query_id", "vec_id", "score").collect()]


def cells_to_visit(forest: Forest, query_ids: np.ndarray, queries: np.ndarray, pairs: list[tuple],
                   vectors: np.ndarray, recall: float) -> int:
    """Least number of cells by which ``recall`` of the true ``pairs`` (query id, position in ``vectors``) is found."""
    total = forest.trees << forest.levels
    where = {}
    for query_id, query in zip(query_ids.tolist(), queries, strict=True):
        place = np.empty(total, np.int64)
        place[forest.visits(query, total)] = np.arange(total)
        where[query_id] = place
    cells = forest.cells(vectors)
    needed = np.sort([where[query_id][cells[at]].min() for query_id, at in pairs])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1 if len(needed) else total


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, trees: int = TREES,
                       recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest of ``vectors`` (vec_id, embedding) to each of ``queries`` (the same columns).

    Columns: query_id, rank (from 1), vec_id and score, the Euclidean distance in double precision; ties go to the
    smaller vec_id. A query is not its own neighbour. Vectors take no part if they or their id are null, if they
    are zero or hold null or non-finite components, or if their length is not the most frequent one. An id should
    stand for one vector. Other columns are left out. ``recall`` is the share of true neighbours found on sample
    queries. With few vectors there is one cell, and the result is exact.
    """
    def usable(rows: DataFrame) -> DataFrame:
        x = F.col("embedding")
        bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
        return rows.where(F.col("vec_id").isNotNull() & x.isNotNull() & ~bad & F.exists(x, lambda v: v != 0)).select(
            F.col("vec_id").cast("long").alias("vec_id"), x.cast("array<double>").alias("vector"))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    rows = rows.where(F.size("vector") == sizes["size"])
    asked = usable(queries).where(F.size("vector") == sizes["size"])

    def drawn(frame: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
        found = frame.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most).toArrow().combine_chunks()
        return found["vec_id"].to_numpy(), _matrix(found["vector"].combine_chunks())

    test_ids, tests = drawn(asked, SAMPLE_QUERIES)
    if not len(test_ids):
        return empty
    _, sample = drawn(rows, SAMPLE_VECTORS)
    levels = min(_MOST_LEVELS, max(0, int(np.log2(sizes["count"] / _CELL_VECTORS))))
    forest = Forest(sample, trees if levels else 1, levels)
    most = 1
    if levels:
        true = _brute_force(rows, test_ids, tests, k)
        wanted = sorted({vec_id for _, vec_id, _ in true})
        found = rows.where(F.col("vec_id").isin(wanted)).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        place = {vec_id: at for at, vec_id in enumerate(found["vec_id"].to_pylist())}
        most = cells_to_visit(forest, test_ids, tests, [(q, place[v]) for q, v, _ in true],
                              _matrix(found["vector"].combine_chunks()), recall)
    return _top(_searched(rows, asked, forest, most, k), k)


def _searched(rows: DataFrame, asked: DataFrame, forest: Forest, most: int, k: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(forest)  # at most 4,095 directions a tree

    def with_cells(frame: DataFrame, visits: int, sizes: np.ndarray | None = None) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _matrix(batch.column(1))
                if batch.num_rows:
                    cells = ([shared.value.visits(x, visits, sizes, k + 1) for x in points] if visits
                             else shared.value.cells(points).tolist())
                    yield pa.record_batch([*batch.columns, pa.array(cells, pa.list_(pa.int64()))],
                                          ["vec_id", "vector", "cells"])

        return frame.mapInArrow(run, "vec_id long, vector array<double>, cells array<long>")

    placed = stored(with_cells(rows, 0), "vector_cells").select("vec_id", "vector", F.explode("cells").alias("cell"))
    counts = stored(placed.groupBy("cell").agg(F.count(F.lit(1)).alias("size")),
                    "cell_sizes")  # a row for each cell: at most 4,096 a tree
    sizes = np.zeros(forest.trees << forest.levels, np.int64)
    for cell, size in counts.collect():
        sizes[cell] = size
    parts = F.broadcast(counts.select("cell", F.ceil(F.col("size") / _PART_VECTORS).cast("int").alias("parts")))
    indexed = placed.join(parts, "cell").select(
        "cell", F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part"), F.lit(0).alias("asks"), "vec_id", "vector")
    visiting = with_cells(asked, most, sizes).select("vec_id", "vector", F.explode("cells").alias("cell")).join(
        parts, "cell").select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                              F.lit(1).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come cell part by cell part, the vectors of each before its queries."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        here, found = None, []
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("cell", "part", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                if end == start:
                    continue
                cell, part, asks = keys[:, start].tolist()
                rows = batch.slice(start, end - start)
                ids, points = rows.column("vec_id").to_numpy(), _matrix(rows.column("vector"))
                if (cell, part) != here:
                    here, held = (cell, part), []
                if not asks:
                    held.append((ids, points))
                elif held:
                    held = [(np.concatenate([x[0] for x in held]), np.concatenate([x[1] for x in held]))]
                    found += nearest(ids, points, *held[0], k)
                    if len(found) > 500_000:
                        found = _best(found, k)
                        if len(found) > 250_000:
                            yield _batch(found)
                            found = []
        if found:
            yield _batch(_best(found, k))

    return indexed.union(visiting).repartition("cell", "part").sortWithinPartitions("cell", "part", "asks").mapInArrow(
        search, _FOUND_DDL)


def embedding_neighbours(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings to each one whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % every == 0))
