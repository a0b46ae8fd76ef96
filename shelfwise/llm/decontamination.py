"""Finds passages of benchmark items in documents: an exact, prefix-filtered containment join.

Each benchmark item is cut into windows of consecutive words. A document contains a window only if it
contains every shingle of it, so the rarest one suffices as the window's join prefix: shingles are ordered by
how often they occur in all documents. Where a document has a window's rarest shingle, the shingle's place in
the window gives the only possible start; windows that would leave the document are passed over, the others
are compared word by word.

Benchmark words are handled in blocks of bounded size, so that what each task loads does not grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import alnum_words, append_columns, small_batches
from shelfwise.llm.storage import stored

WINDOW_WORDS = 10
SHINGLE_WORDS = 5
_BLOCK_WORDS = 400_000
_PART_WORDS = 10_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _item_parts(items: DataFrame, window: int) -> DataFrame:
    """Items as rows of at most 10,000 words; neighbours overlap so that every window lies in one part."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [(item_id, b" ".join(words[start:start + _PART_WORDS + window - 1]))
                    for item_id, text in zip(batch.column("item_id").to_pylist(),
                                             batch.column("text").cast(pa.binary()).to_pylist(), strict=True)
                    if item_id is not None and (words := alnum_words(text))
                    for start in range(0, max(1, len(words) - window + 1), _PART_WORDS)]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int64()),
                                   pa.array([r[1] for r in rows], pa.binary())], ["item_id", "words"])

    return items.select("item_id", "text").mapInArrow(run, "item_id long, words binary")


class BenchmarkBlock:
    """Windows of some items as rows of word numbers, and the shingles that lead to them."""

    def __init__(self, parts: list[tuple[int, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, tuple[int, ...]], None] = {}
        for item_id, words in parts:
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words.split(b" ")]
            for start in range(max(1, len(ids) - window + 1)):
                windows[item_id, tuple(ids[start:start + window])] = None
        self.items = np.array([item_id for item_id, _ in windows], np.int64)
        self.lengths = np.array([len(ids) for _, ids in windows], np.int64)
        self.words = np.zeros((len(windows), window), np.int64)
        for row, (_, ids) in enumerate(windows):
            self.words[row, :len(ids)] = ids
        #: shingle length -> every shingle of the windows: its key, window and place there
        self.shingles: dict[int, tuple[np.ndarray, ...]] = {}
        for size in np.unique(np.minimum(self.lengths, SHINGLE_WORDS)).tolist():
            rows = np.flatnonzero(np.minimum(self.lengths, SHINGLE_WORDS) == size)
            place = np.arange(window - size + 1)
            at, row = np.meshgrid(place, rows)
            inside = at + size <= self.lengths[row]
            at, row = at[inside], row[inside]
            keys = _keys(self.words.ravel(), row * window + at, size)
            self.shingles[size] = keys, row, at
        self.prefix = {}

    def order(self, counts: dict[tuple[int, int], int]) -> None:
        """Keep the rarest shingle of each window, by (length, key) counts over all documents."""
        for size, (keys, row, at) in self.shingles.items():
            often = np.array([counts.get((size, int(key.view(np.int64))), 0) for key in keys], np.int64)
            rank = np.lexsort((at, often, row))
            first = rank[np.concatenate([[True], np.diff(row[rank]) > 0])] if len(rank) else rank
            first = first[np.argsort(keys[first], kind="stable")]
            self.prefix[size] = keys[first], row[first], at[first]
        self.shingles = {}


def _keys(ids: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    key = np.zeros(len(at), np.uint64)
    for step in range(size):
        key = (key ^ ids[at + step].astype(np.uint64)) * _FACTOR
        key ^= key >> np.uint64(29)
    return key


def _numbered(texts: list[bytes | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts in a row, a zero behind each text and for each other word; words per text."""
    words = [alnum_words(text) for text in texts]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    flat = chain.from_iterable(chain(part, (b"",)) for part in words)
    return np.fromiter(map(numbers.get, flat, repeat(0)), np.int64, int(lengths.sum()) + len(words)), lengths


def _known_runs(ids: np.ndarray, size: int) -> np.ndarray:
    """Places at which ``size`` benchmark words follow each other."""
    known = np.concatenate([[0], np.cumsum(ids > 0)])
    return np.flatnonzero(known[size:] - known[:-size] == size) if len(ids) >= size else np.zeros(0, np.int64)


def _shingle_counts(docs: DataFrame, block: BenchmarkBlock) -> dict[tuple[int, int], int]:
    """How often each shingle of the block occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (block.numbers, {size: np.unique(keys) for size, (keys, _, _) in block.shingles.items()}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, shingles = shared.value
        totals = {size: np.zeros(len(keys), np.int64) for size, keys in shingles.items()}
        for batch in small_batches(batches, "text"):
            ids, _ = _numbered(batch.column("text").cast(pa.binary()).to_pylist(), numbers)
            for size, keys in shingles.items():
                found = _keys(ids, _known_runs(ids, size), size)
                place = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
                totals[size] += np.bincount(place[keys[place] == found], minlength=len(keys))
        for size, keys in shingles.items():
            seen = np.flatnonzero(totals[size])
            yield pa.record_batch([pa.array(np.full(len(seen), size)), pa.array(keys[seen].view(np.int64)),
                                   pa.array(totals[size][seen])], ["size", "key", "n"])

    counts = docs.select("text").mapInArrow(run, "size long, key long, n long").groupBy("size", "key").agg(F.sum("n"))
    return {(size, key): n for size, key, n in counts.collect()}  # at most the shingles of one block


def _occurrences(ids: np.ndarray, ends: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """Start in ``ids`` and number of every benchmark window that occurs; ``ends``: where each text ends."""
    starts, rows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for size, (keys, row, place) in block.prefix.items():
        at = _known_runs(ids, size)
        found = _keys(ids, at, size)
        first, last = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
        many = last - first
        entry = np.repeat(first - (np.cumsum(many) - many), many) + np.arange(int(many.sum()))
        start, window = np.repeat(at, many) - place[entry], row[entry]
        text = np.searchsorted(ends, np.repeat(at, many), side="right")
        fits = (start >= np.where(text > 0, ends[text - 1] + 1, 0)) & (start + block.lengths[window] <= ends[text])
        start, window = start[fits], window[fits]
        for step in range(block.words.shape[1]):
            inside = step < block.lengths[window]
            same = ~inside | (ids[np.minimum(start + step, len(ids) - 1)] == block.words[window, step])
            start, window = start[same], window[same]
        starts.append(start)
        rows.append(window)
    return np.concatenate(starts), np.concatenate(rows)


def _merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def _mark(docs: DataFrame, block: BenchmarkBlock) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def compute(texts: list[bytes | None]) -> list:
        block = shared.value
        ids, lengths = _numbered(texts, block.numbers)
        ends = np.cumsum(lengths + 1) - 1
        begins = ends - lengths
        start, window = _occurrences(ids, ends, block)
        text = np.searchsorted(ends, start, side="right")
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[int]] = [set() for _ in texts]
        for t, s, e, item in zip(text.tolist(), (start - begins[text]).tolist(),
                                 (start - begins[text] + block.lengths[window]).tolist(),
                                 block.items[window].tolist(), strict=True):
            spans[t].append((s, e))
            items[t].add(item)
        return [lengths, [_merged(s) for s in spans], [sorted(i) for i in items]]

    return append_columns(docs, "text", "n_words long, new_spans array<struct<start: long, end: long>>, "
                                        "new_items array<long>", compute)


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Add to ``docs``: n_words, hit_spans (word ranges inside any occurrence of a window) and item_ids.

    ``docs`` needs column text, ``items`` item_id and text. An item of fewer words than ``window`` is one
    window; one without words has none. Null texts have no words, items with a null id are left out, repeated
    ids are one item, and repeated documents are judged one by one. Columns of ``docs`` named like an added
    one are replaced. Without items or documents, nothing is hit.
    """
    parts = stored(_item_parts(items, window).distinct(), "benchmark_parts")  # copies would meet in one block
    words = parts.agg(F.sum(F.length("words"))).first()[0] or 0
    blocks = max(1, -(-words // (6 * _BLOCK_WORDS)))
    struct = "array<struct<start: bigint, end: bigint>>"
    own = docs.drop("n_words", "hit_spans", "item_ids").columns
    plain = ["text" if name == "text" else f"own_{i}" for i, name in enumerate(own)]  # no name of a column added below
    docs = docs.select(own).toDF(*plain).withColumns({
        "n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast(struct), "item_ids": F.array().cast("array<long>")})
    for number in range(blocks):
        rows = parts.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == number).collect()  # bounded
        block = BenchmarkBlock([(r.item_id, bytes(r.words)) for r in rows], window)
        block.order(_shingle_counts(docs, block))
        docs = _mark(docs, block).withColumns({
            "hit_spans": F.concat("hit_spans", "new_spans"),
            "item_ids": F.array_sort(F.array_union("item_ids", "new_items"))}).drop("new_spans", "new_items")
        if number + 1 < blocks:
            docs = stored(docs, "benchmark_marks")
    if blocks > 1:
        docs = docs.withColumn("hit_spans", F.expr("""
            aggregate(array_sort(hit_spans), cast(array() as array<struct<start: bigint, end: bigint>>), (done, x) ->
                if(size(done) > 0 and x.start <= element_at(done, -1).end,
                   concat(slice(done, 1, size(done) - 1), array(named_struct(
                       'start', element_at(done, -1).start, 'end', greatest(element_at(done, -1).end, x.end)))),
                   concat(done, array(x))))"""))
    added = ["n_words", "hit_spans", "item_ids"]
    return docs.select(*plain, *added).toDF(*own, *added)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words repeat a benchmark passage, and of which items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    names = F.array_join(F.array_sort(F.transform("item_ids", lambda x: x.cast("string"))), ",")
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(names.cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
