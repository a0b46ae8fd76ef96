"""N-gram Jaccard join of texts: MinHash bands find candidates, full sets of word n-grams decide.

Texts of equal words are one class from the start and take part once. A text's MinHash values are cut into
bands; texts that agree on a band share a bucket. Buckets of the same texts are compared once. Within a bucket
all texts are compared by array operations in blocks of bounded size, and what leaves a task is no list of pairs
but, for each text, its number of links and the smallest text it is connected to there.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import small_batches
from shelfwise.llm.storage import stored
from shelfwise.llm.words import mixed, shingle_hashes, word_hashes
from shelfwise.operators.graph import linked_components

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.998
_MOST_HASHES = 128
_BLOCK_TEXTS = 1000
_COLUMNS = 4096


def bands_and_rows(similarity: float, recall: float) -> tuple[int, int]:
    """Most rows a band, so fewest false candidates, with which a pair at ``similarity`` is found with
    probability ``recall`` by at most 128 hashes."""
    fits = [(ceil(log(1 - recall) / log(1 - similarity ** rows)), rows) for rows in range(1, 17)]
    return max((f for f in fits if f[0] * f[1] <= _MOST_HASHES), key=lambda f: f[1])


def _fingerprints(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each text's words in order; 0 without words."""
    counts = np.diff(starts)
    place = (np.arange(len(words)) - np.repeat(starts[:-1], counts)).astype(np.uint64)
    some = np.flatnonzero(counts)
    prints = np.zeros(len(counts), np.uint64)
    if len(some):
        factor = mixed(np.array([1 << 20], np.uint64)) | np.uint64(1)
        prints[some] = np.add.reduceat(mixed(words + place * factor), starts[some])
    return prints.view(np.int64)


def _signatures(docs: DataFrame, ngram: int, bands: int, rows: int) -> DataFrame:
    """Per document: a fingerprint of its words in order, their number, and its band hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mixed(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) << np.uint64(20)) | np.uint64(1)
        for batch in small_batches(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            counts = np.diff(starts)
            grams, begins = shingle_hashes(words, starts, ngram)
            some = np.flatnonzero(counts)
            found = np.zeros((bands, len(counts)), np.uint64)
            if len(some):
                for number in range(bands * rows):
                    least = np.minimum.reduceat(grams * seeds[2 * number] + seeds[2 * number + 1], begins[some])
                    found[number // rows, some] = mixed(found[number // rows, some] + least)
            flat = pa.array(found.T.ravel().view(np.int64))
            yield pa.record_batch([
                batch.column("doc_id"), pa.array(_fingerprints(words, starts)), pa.array(counts),
                pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * bands), flat),
            ], ["doc_id", "print", "n_words", "bands"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(
        run, "doc_id long, print long, n_words long, bands array<long>")


def _with_ngrams(texts: DataFrame, ngram: int) -> DataFrame:
    """Replace the text by its sorted, distinct n-gram hashes as bytes.

    Rows whose text is not the one that ``print`` and ``n_words`` stand for are left out, as are these columns.
    """
    names = [c for c in texts.columns if c not in ("text", "print", "n_words")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words, starts = word_hashes(batch.column("text"))
            same = ((_fingerprints(words, starts) == batch.column("print").to_numpy())
                    & (np.diff(starts) == batch.column("n_words").to_numpy()))
            grams, begins = shingle_hashes(words, starts, ngram)
            sets = [np.unique(grams[a:b]).tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sets, pa.binary())], names=[*names, "grams"]).filter(
                    pa.array(same))

    schema = texts.select(*names, F.lit(b"").alias("grams")).schema
    return texts.mapInArrow(run, schema)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from 0/1 matrices of the members that more than one set has."""
    sizes = np.array([len(s) for s in sets])
    _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(often > 1) - 1
    row, shared = np.repeat(np.arange(len(sets)), sizes), often[column] > 1
    row, column = row[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        part = np.zeros((len(sets), min(_COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        part[row[a:b], column[a:b] - start] = 1
        out += part @ part.T
    return out


def compare_block(texts: np.ndarray, copies: np.ndarray, side: np.ndarray, bands: np.ndarray, band: int,
                  sets: list[np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each text with others of the block, and the smallest text connected to it there.

    ``side``: 0 and 1 for texts of two parts, of which only pairs across count; equal for a single part. A pair
    counts in the first band it agrees on, so no pair counts twice.
    """
    sizes = np.array([len(s) for s in sets], np.float32)
    common = _overlaps(sets)
    linked = common >= np.float32(similarity) * (sizes[:, None] + sizes - common) * (1 - 1e-6)
    np.fill_diagonal(linked, False)
    if side.any():
        linked &= side[:, None] != side
    for earlier in range(band):
        linked &= bands[:, earlier, None] != bands[:, earlier]
    links = linked @ copies
    least, before = texts, None
    row, column = np.nonzero(linked)
    while before is None or (least != before).any():
        before, least = least, least.copy()
        np.minimum.at(least, row, before[column])
    return links, least


def _compared(members: DataFrame, similarity: float) -> DataFrame:
    """Per text and block: links and least connected text. ``members`` has a row for each text and block."""
    schema = pa.schema([("text_id", pa.int64()), ("links", pa.int64()), ("least", pa.int64())])

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.take(np.unique(rows["text_id"].to_numpy(), return_index=True)[1])  # a repeated row counts once here
        texts = rows["text_id"].to_numpy()
        bands = np.array(rows["bands"].to_pylist())
        sets = [np.frombuffer(x, np.uint64) for x in rows["grams"].to_pylist()]
        links, least = compare_block(texts, rows["copies"].to_numpy(), rows["side"].to_numpy(), bands,
                                     rows["band"][0].as_py(), sets, similarity)
        some = links > 0
        return pa.record_batch([pa.array(texts[some]), pa.array(links[some]), pa.array(least[some])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in small_batches(batches, "grams"):
            keys = np.stack([batch.column(c).to_numpy() for c in ("band", "bucket", "part_a", "part_b")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:], strict=False):
                part = batch.slice(start, end - start)
                if waiting and any(waiting[0].column(c)[0] != part.column(c)[0]
                                   for c in ("band", "bucket", "part_a", "part_b")):
                    yield block(pa.Table.from_batches(waiting))
                    waiting = []
                waiting.append(part)
        if waiting:
            yield block(pa.Table.from_batches(waiting))

    key = ["band", "bucket", "part_a", "part_b"]
    return members.repartition(*key).sortWithinPartitions(*key).mapInArrow(run, "text_id long, links long, least long")


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM_WORDS,
                           recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    Two rows are linked if the Jaccard similarity of their sets of word n-grams is at least ``similarity``;
    a text of fewer words is one n-gram. class_id is the smallest doc_id among all rows connected by links,
    n_links the number of rows linked to this one; a pair at exactly ``similarity`` is found with probability
    ``recall``, closer ones more surely. Texts without words (null, empty) have no links and are a class of
    their own. Repeated rows are copies of each other; rows of one id that differ in text are compared each by its
    own. Rows with a null doc_id are left out, as are other columns.
    """
    bands, rows = bands_and_rows(similarity, recall)
    signatures = stored(_signatures(docs, ngram, bands, rows), "text_signatures")
    texts = stored(signatures.where("n_words > 0").groupBy("print", "n_words").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.min("bands").alias("bands")).withColumn(
        "text_id", F.monotonically_increasing_id()), "texts")

    buckets = texts.select("text_id", F.posexplode("bands").alias("band", "bucket"))
    alike = buckets.groupBy("band", "bucket").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("text_id")).alias("members"),
        F.min("text_id").alias("least")).where("size > 1")
    kept = stored(alike.groupBy("size", "members", "least").agg(F.min(F.struct("band", "bucket")).alias("at"))
                  .select("at.*", F.ceil(F.col("size") / _BLOCK_TEXTS).cast("long").alias("parts")), "buckets")
    part = F.pmod(F.xxhash64("text_id"), "parts")
    places = stored(buckets.join(kept, ["band", "bucket"]).withColumn("part", part).groupBy("text_id").agg(
        F.collect_list(F.struct("band", "bucket", "parts", "part")).alias("places")), "bucket_members")
    candidates = stored(places.join(texts, "text_id"), "candidates")

    found = docs.select("doc_id", "text").join(candidates, "doc_id").drop("doc_id")
    members = (_with_ngrams(found, ngram).select("*", F.explode("places").alias("at")).drop("places")
               .select("*", "at.*", F.explode(F.sequence(F.lit(0), F.col("at.parts") - 1)).alias("other")).drop("at")
               .withColumns({"part_a": F.least("part", "other"), "part_b": F.greatest("part", "other"),
                             "side": (F.col("part") > F.col("other")).cast("long")}))
    linked = stored(_compared(members, similarity), "text_links")
    counts = linked.groupBy("text_id").agg(F.sum("links").alias("links"))
    components = stored(linked_components(linked, "text_id", "least").select(
        F.col("node").alias("text_id"), "component").join(texts.select("text_id", "doc_id"), "text_id"), "components")
    classes = components.join(components.groupBy("component").agg(F.min("doc_id").alias("class_id")), "component").select(
        "text_id", "class_id")
    result = stored(texts.join(counts, "text_id", "left").join(classes, "text_id", "left").select(
        "print", "n_words", F.coalesce("class_id", "doc_id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "text_classes")
    return signatures.join(result, ["print", "n_words"], "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicate_classes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
