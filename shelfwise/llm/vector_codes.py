"""Vectors as short codes: each of 8 equal parts is replaced by the number of the nearest entry of that part's codebook.

All arithmetic is on integers, so every machine finds the same codes. Parts and entries go through a Walsh-Hadamard
transform, which keeps distances but for a constant factor and gathers most of them in the coefficients of low
sequency (few changes of sign). Squared differences are summed in that order, and an entry is given up once its sum
exceeds the whole distance to a good one.

Codebooks are improved over all vectors: each task sums up the parts it gave to each entry, so a round moves no more
than one codebook a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.llm.storage import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
_SUMS = pa.schema([(name, pa.int64()) for name in ("part", "entry", "place", "total", "parts")])


def transform(parts: np.ndarray) -> np.ndarray:
    """The integer Walsh-Hadamard transform along the last axis, padded with zeros to a power of two, by sequency."""
    size = 1 << max(parts.shape[-1] - 1, 0).bit_length()
    padded = np.zeros((*parts.shape[:-1], size), np.int64)
    padded[..., :parts.shape[-1]] = parts
    signs = _butterfly(np.eye(size, dtype=np.int64))
    return _butterfly(padded)[..., np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]


def _butterfly(rows: np.ndarray) -> np.ndarray:
    half = 1
    while half < rows.shape[-1]:
        pairs = rows.reshape(*rows.shape[:-1], -1, 2, half)
        left, right = pairs[..., 0, :], pairs[..., 1, :]
        rows, half = np.stack([left + right, left - right], axis=-2).reshape(rows.shape), 2 * half
    return rows


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each transformed row, its nearest transformed entry (ties: the first) and their squared distance there.

    The entry that is nearest by the first coefficients gives a limit; pairs of a row and an entry beyond it are
    dropped as soon as their sum is.
    """
    size = rows.shape[1]
    done = max(size // 4, 1)
    first = ((rows[:, None, :done] - entries[None, :, :done]) ** 2).sum(axis=2)
    limit = ((rows - entries[first.argmin(axis=1)]) ** 2).sum(axis=1)
    row, entry = np.nonzero(first <= limit[:, None])
    total = first[row, entry]
    while done < size:
        end = min(2 * done, size)
        total = total + ((rows[row, done:end] - entries[entry, done:end]) ** 2).sum(axis=1)
        left = total <= limit[row]
        row, entry, total, done = row[left], entry[left], total[left], end
    starts = np.flatnonzero(np.diff(row, prepend=-1))
    least = np.minimum.reduceat(total, starts) if len(starts) else total
    best = np.flatnonzero(total == least[row])
    best = best[np.flatnonzero(np.diff(row[best], prepend=-1))]
    return entry[best], least


def _usable(vector: Column) -> Column:
    def broken(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, broken)


def _integer_parts(vectors: pa.Array, length: int) -> np.ndarray:
    """The vectors' parts as integers: n x parts x components."""
    size = -(-length // PARTS)
    most = (1 << 28) // (1 << (size - 1).bit_length())  # squared distances of whole vectors then fit 64 bits
    values = np.zeros((len(vectors), PARTS * size))
    values[:, :length] = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
    return np.clip(np.floor(values * SCALE), -most, most).astype(np.int64).reshape(-1, PARTS, size)


class Codebooks:
    """The entries of all parts (part x entry x component), for vectors of ``length`` components."""

    def __init__(self, entries: np.ndarray, length: int):
        self.entries, self.length = entries, length

    def codes(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the entries of its parts, and its squared distance to them."""
        found = [nearest(transform(parts[:, part]), transform(self.entries[part])) for part in range(PARTS)]
        factor = transform(self.entries[0]).shape[-1]
        return np.stack([entry for entry, _ in found], axis=1), sum(distance for _, distance in found) // factor

    def digest(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _round(vectors: DataFrame, books: Codebooks) -> np.ndarray:
    """The entries after one round: each becomes the rounded-down mean of the parts nearest to it."""
    shape = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            parts = _integer_parts(batch.column(0), books.length)
            entries, _ = books.codes(parts)
            for part in range(PARTS):
                np.add.at(totals[part], entries[:, part], parts[:, part])
                counts[part] += np.bincount(entries[:, part], minlength=shape[1])
        part, entry, place = np.nonzero(np.broadcast_to(counts[:, :, None], shape))
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in (
            part, entry, place, totals[part, entry, place], counts[part, entry])], schema=_SUMS)

    ddl = ", ".join(f"{name} long" for name in _SUMS.names)
    rows = (vectors.mapInArrow(sums, ddl).groupBy("part", "entry", "place")
            .agg(F.sum("total").alias("total"), F.sum("parts").alias("parts")).collect())  # one row a component
    entries = books.entries.copy()
    for r in rows:
        entries[r.part, r.entry, r.place] = r.total // r.parts
    return entries


def _of_length(vectors: DataFrame, column: str, length: int) -> DataFrame:
    return vectors.where(_usable(F.col(column)) & (F.size(column) == length))


def learn_codebooks(vectors: DataFrame, key: str, column: str) -> Codebooks | None:
    """Codebooks that start from the vectors with the smallest keys and are improved over all; None without vectors."""
    usable = vectors.select(key, column).where(_usable(F.col(column)))
    smallest = usable.orderBy(key, column).limit(1).collect()
    if not smallest:
        return None
    length = len(smallest[0][1])
    start = _of_length(vectors, column, length).select(key, column).orderBy(key, column).limit(ENTRIES).collect()
    parts = _integer_parts(pa.array([r[1] for r in start]), length)
    books = Codebooks(parts.transpose(1, 0, 2), length)
    for _ in range(ROUNDS):
        books = Codebooks(_round(_of_length(vectors, column, length).select(column), books), length)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks | None, column: str) -> DataFrame:
    """The other columns of ``vectors`` with code (two hexadecimal digits a part) and error (squared distance).

    Vectors that are NULL, empty, of another length than the codebooks', or hold a NULL or a component that is not
    finite are left out. A length that 8 does not divide is filled up with zeros. Components beyond some thousands
    count as that limit, so that all sums fit 64 bits. Own columns named code or error are replaced.
    """
    kept = vectors.drop("code", "error")
    rest = [field for field in kept.schema.fields if field.name != column]
    schema = StructType([*rest, StructField("code", StringType()), StructField("error", LongType())])
    if books is None:
        return vectors.sparkSession.createDataFrame([], schema)
    names = [field.name for field in rest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, error = books.codes(_integer_parts(batch.column(len(names)), books.length))
            texts = [row.tobytes().hex() for row in entries.astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string()), pa.array(error)],
                                             names=schema.names)

    return _of_length(kept, column, books.length).select(*names, column).mapInArrow(run, schema)


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over each label."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    books = learn_codebooks(vectors, "vec_id", "embedding")
    codes = stored(encode_vectors(vectors, books, "embedding"), "vector_codes")
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest() if books else None).alias("codebooks_sha256"))
