"""Katz backoff language model of word pairs, trained on some documents and applied to all.

A pair of words seen in training has its count, discounted by Good-Turing, over the count of its first word. What
the discounts save goes to the words that never followed, in proportion to their own frequency, by a backoff
weight that makes each word's continuations sum to exactly one.

Counts are kept in tables partitioned by the hash of what is counted. Texts stay where they are, as blocks of
tokens: each block asks every partition once for all words or pairs that it holds, however often they occur there,
and gets the totals of the whole corpus back in the same order. So a frequent word or pair is no larger a request
than a rare one, and no table needs to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.batches import small_batches
from shelfwise.llm.storage import stored
from shelfwise.llm.words import VISIBLE, mixed, word_hashes

#: Pairs seen more often than this are not discounted.
MOST_DISCOUNTED = 5
_BLOCK_TOKENS = 500_000
_END = np.uint64(0x5DEECE66D1234567)  # ends a document, and stands before the next one's first word


def _packed(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compresses far better."""
    return np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their differences."""
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _token_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, train) as blocks: their distinct words as sorted hashes, and tokens as places there."""
    def block(docs: list[pa.RecordBatch], tokens: list[np.ndarray], lengths: list[np.ndarray], number: int) -> pa.RecordBatch:
        rows = pa.Table.from_batches(docs)
        words, places = np.unique(np.concatenate(tokens), return_inverse=True)
        return pa.record_batch([
            pa.array([number]), pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
            pa.array([rows["train"].to_pylist()], pa.list_(pa.bool_())),
            pa.array([np.concatenate(lengths).astype("<i8").tobytes()], pa.binary()),
            pa.array([_packed_keys(words)], pa.binary()), pa.array([_packed(places.astype(np.uint32))], pa.binary()),
            pa.array([len(places)]),
        ], ["block", "doc_ids", "train", "lengths", "words", "tokens", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, tokens, lengths, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        for batch in small_batches(batches, "text"):
            if not batch.num_rows:
                continue
            found, starts = word_hashes(batch.column("text"), VISIBLE)
            waiting.append(batch.select(["doc_id", "train"]))
            tokens.append(np.insert(found, starts[1:], _END))
            lengths.append(np.diff(starts) + 1)
            size += len(tokens[-1])
            if size >= _BLOCK_TOKENS:
                yield block(waiting, tokens, lengths, number)
                number, waiting, tokens, lengths, size = number + 1, [], [], [], 0
        if waiting:
            yield block(waiting, tokens, lengths, number)

    return docs.select("doc_id", "text", "train").mapInArrow(
        run, "block long, doc_ids array<long>, train array<boolean>, lengths binary, words binary, tokens binary, size long")


class Block:
    """One row of token blocks as arrays, with its distinct pairs of words."""

    def __init__(self, row: dict):
        self.words = _unpacked_keys(row["words"])
        self.tokens = _unpacked(row["tokens"], np.uint32)
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.train = np.array([bool(x) for x in row["train"]])
        self.learnt = np.repeat(self.train, self.lengths)

    def word_entries(self) -> tuple[np.ndarray, np.ndarray]:
        return self.words, np.bincount(self.tokens[self.learnt], minlength=len(self.words))

    def find_pairs(self) -> None:
        """``before`` and ``after``: word places of each distinct pair, by hash; ``pair``: the pair of each token."""
        count = len(self.words)
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]]).astype(np.int64)  # each text follows an end
        codes, pair = np.unique(before * count + self.tokens, return_inverse=True)
        before, after = codes // count, codes % count
        keys = mixed(mixed(self.words[before]) + self.words[after])
        order = np.argsort(keys, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.keys, self.before, self.after, self.pair = keys[order], before[order], after[order], place[pair]

    def pair_entries(self) -> tuple[np.ndarray, np.ndarray]:
        self.find_pairs()
        return self.keys, np.bincount(self.pair[self.learnt], minlength=len(self.keys))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


def _ask(blocks: DataFrame, entries: Callable[[dict], tuple[np.ndarray, np.ndarray]], parts: int, kind: type,
         answer: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, list[int]]]) -> DataFrame:
    """Sum the values of equal keys over all blocks, and send each block what ``answer`` makes of the sums of its keys.

    ``entries`` gives the sorted keys of a block and their values, of type ``kind``. ``answer`` gets the sums of a
    partition's distinct keys, and for all requests in order of their keys whether each is the first with its key.
    Columns: block, part, reply, and stats in one row a partition.
    """
    borders = np.array([(part << 64) // parts for part in range(1, parts)], np.uint64)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys, values = entries(row)
            cuts = [0, *np.searchsorted(keys, borders).tolist(), len(keys)]
            found = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            yield pa.record_batch([
                pa.array([part for part, _, _ in found], pa.int32()), pa.array([row["block"]] * len(found), pa.int64()),
                pa.array([_packed_keys(keys[a:b]) for _, a, b in found], pa.binary()),
                pa.array([_packed(values[a:b]) for _, a, b in found], pa.binary())], ["part", "block", "keys", "values"])

    def reply(rows: pa.Table) -> pa.Table:
        keys = [_unpacked_keys(x.as_buffer()) for x in rows["keys"]]
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        keys = np.concatenate(keys)
        values = np.concatenate([_unpacked(x.as_buffer(), kind) for x in rows["values"]]).reshape(len(keys), -1)
        order = np.argsort(keys, kind="stable")
        first = np.concatenate([[True], np.diff(keys[order]) > 0])
        sums = np.add.reduceat(values[order], np.flatnonzero(first), axis=0)
        found, stats = answer(sums, first)
        out = np.empty_like(found)
        out[order] = found
        return pa.table({
            "block": rows["block"], "part": rows["part"],
            "reply": pa.array([_packed(out[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary()),
            "stats": pa.array([stats] + [None] * (len(rows) - 1), pa.list_(pa.int64()))})

    return blocks.mapInArrow(split, "part int, block long, keys binary, values binary").groupBy("part").applyInArrow(
        reply, "block long, part int, reply binary, stats array<long>")


def _totals(sums: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Twice each count, plus one for the first request; stats: sum, how many are not 0, how many are 1, 2 and so on."""
    sums = sums[:, 0]
    often = np.bincount(np.minimum(sums, MOST_DISCOUNTED + 2), minlength=MOST_DISCOUNTED + 3)
    return sums[np.cumsum(first) - 1] * 2 + first, [int(sums.sum()), int(often[1:].sum()), *often[1:MOST_DISCOUNTED + 2].tolist()]


def _backoff_weights(sums: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """What the words seen after a word leave, over what they leave of the single words' distribution."""
    return ((1 - sums[:, 0]) / (1 - sums[:, 1]))[np.cumsum(first) - 1], []


def _replies(answers: DataFrame, name: str) -> DataFrame:
    """One row a block: all its replies in order of the keys."""
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("part", "reply"))).alias(name))


def _joined(replies: list[dict] | None, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(x["reply"], kind) for x in replies or [])])


def good_turing(often: list[int]) -> np.ndarray:
    """Factors for counts 0, 1, ... from ``often``, the numbers of pairs seen once, twice and so on.

    Above the largest discounted count the factor is 1, as it is where the numbers allow no discount.
    """
    most = len(often) - 1
    out = np.ones(most + 2)
    tail = (most + 1) * often[most] / often[0] if often[0] else 1.0
    for count in range(1, most + 1):
        if often[count - 1] and tail < 1:
            expected = (count + 1) * often[count] / often[count - 1]
            factor = (expected / count - tail) / (1 - tail)
            out[count] = factor if 0 < factor < 1 else 1.0
    return out


def _scored(row: dict, total: int, distinct: int, discounts: np.ndarray) -> dict:
    """Scores of a block's documents but for backoff weights, and the block's share in these weights."""
    block = Block(row)
    block.find_pairs()
    known = _joined(row["word_counts"], np.int64) >> 1
    replies = _joined(row["pair_counts"], np.int64)
    often, first = replies >> 1, replies & 1 == 1
    single = (known + 1) / (total + distinct + 1)
    # One unseen event more than the word's count keeps something for words that never followed it.
    seen = discounts[np.minimum(often, len(discounts) - 1)] * often / (known[block.before] + 1)
    own = np.flatnonzero(first & (often > 0))
    sums = np.stack([np.bincount(block.before[own], seen[own], len(known)),
                     np.bincount(block.before[own], single[block.after[own]], len(known))], axis=1)
    by_pair = np.log10(np.where(often > 0, seen, single[block.after]))
    unseen = np.flatnonzero(often[block.pair] == 0)
    backing_off = block.before[block.pair[unseen]]
    asked = np.union1d(np.flatnonzero(sums[:, 0]), backing_off)
    return {
        "n_tokens": block.lengths,
        "n_known": np.add.reduceat((known[block.tokens] > 0).astype(np.int64), block.starts),
        "base_score": np.add.reduceat(np.log10(single)[block.tokens], block.starts),
        "partial": np.add.reduceat(by_pair[block.pair], block.starts), "words": _packed_keys(block.words[asked]),
        "sums": _packed(sums[asked]),
        "unseen_docs": _packed((np.searchsorted(block.starts, unseen, side="right") - 1).astype(np.uint32)),
        "unseen_words": _packed(np.searchsorted(asked, backing_off).astype(np.uint32))}


_SCORED = [("n_tokens", pa.list_(pa.int64())), ("n_known", pa.list_(pa.int64())), ("base_score", pa.list_(pa.float64())),
           ("partial", pa.list_(pa.float64())), ("words", pa.binary()), ("sums", pa.binary()),
           ("unseen_docs", pa.binary()), ("unseen_words", pa.binary())]


def score_documents(docs: DataFrame, train: Column) -> DataFrame:
    """Log10 probabilities of all ``docs`` (doc_id, text) by a model of those for which ``train`` is true.

    Columns: doc_id, train, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (by single
    words, each one's count plus one over all) and score. Tokens are words between white space, A-Z in lower case,
    and an end for each document, so a null or empty text is one token. An unknown word has the probability that
    one more word, never seen, would have. Repeated rows count and are scored one by one; a null ``train`` is
    false; other columns are left out. Without training documents all tokens are equally unlikely.
    """
    flagged = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"))
    blocks = stored(_token_blocks(flagged), "token_blocks")
    parts = max(1, -(-(blocks.agg(F.sum("size")).first()[0] or 0) // _BLOCK_TOKENS))

    words = stored(_ask(blocks, lambda row: Block(row).word_entries(), parts, np.int64, _totals), "word_counts")
    pairs = stored(_ask(blocks, lambda row: Block(row).pair_entries(), parts, np.int64, _totals), "pair_counts")
    total, distinct = words.agg(F.sum(F.col("stats")[0]), F.sum(F.col("stats")[1])).first()
    often = pairs.agg(*(F.sum(F.col("stats")[2 + at]) for at in range(MOST_DISCOUNTED + 1))).first()
    total, distinct, discounts = total or 0, distinct or 0, good_turing([x or 0 for x in often])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            found = _scored(row, total, distinct, discounts)
            yield pa.record_batch([
                pa.array([row["block"]]), pa.array([row["doc_ids"]], pa.list_(pa.int64())),
                pa.array([row["train"]], pa.list_(pa.bool_())),
                *(pa.array([found[name]], kind) for name, kind in _SCORED)],
                ["block", "doc_ids", "train", *(name for name, _ in _SCORED)])

    scored = stored(blocks.join(_replies(words, "word_counts"), "block").join(
        _replies(pairs, "pair_counts"), "block").mapInArrow(
        score, "block long, doc_ids array<long>, train array<boolean>, n_tokens array<long>, n_known array<long>, "
               "base_score array<double>, partial array<double>, words binary, sums binary, unseen_docs binary, "
               "unseen_words binary"), "block_scores")
    weights = _ask(scored.select("block", "words", "sums"), lambda row: (
        _unpacked_keys(row["words"]), _unpacked(row["sums"], np.float64).reshape(-1, 2)), parts,
        np.float64, _backoff_weights)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            weight = np.log10(_joined(row["weights"], np.float64))
            docs, words = _unpacked(row["unseen_docs"], np.uint32), _unpacked(row["unseen_words"], np.uint32)
            more = np.bincount(docs, weight[words], len(row["doc_ids"]))
            yield pa.record_batch([
                pa.array(row["doc_ids"], pa.int64()), pa.array(row["train"], pa.bool_()), pa.array(row["n_tokens"]),
                pa.array(row["n_known"]), pa.array(row["base_score"]), pa.array(np.array(row["partial"]) + more)],
                ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    # A block whose pairs all occur in others before it, and in training, asks for no weight.
    return scored.drop("words", "sums").join(_replies(weights, "weights"), "block", "left").mapInArrow(
        finish, "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double").select(
        "doc_id", "train", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, by a model that has not seen the held-out seventh."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(docs, ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
