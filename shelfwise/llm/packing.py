"""Packing of tokenised documents into training sequences of several context sizes.

Whole windows of a long document become sequences of their own. What is left of each document is routed to
the shortest context size that holds it. Windows are then packed size by size, longest first; the gap behind
a document is filled with shorter ones, at last with part of one, so every window is full. Each task packs
the documents of its own partition and keeps only a bounded stock of unpacked rests, so no token is shuffled.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.tokens import ID_BYTES, encoder, tokenizer_file

CONTEXT_SIZES = (256, 512, 1024, 2048)
STEP_TOKENS = 1 << 19
_STOCK_TOKENS = 1 << 21
_END_ID = 1

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("context_size", pa.int64()), ("step_group", pa.int64()),
])
_PIECES_DDL = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
               "context_size long, step_group long")


class WindowPacker:
    """Fills windows from a stock of document rests; ``rows`` holds the pieces of finished windows.

    A rest is (length, number, doc_id, start, ids, doc_tokens). Sequence ids and step groups start at
    ``first_id``; a step group collects windows of one context size up to ``STEP_TOKENS`` tokens, so all
    groups but the last of a size are equally heavy.
    """

    def __init__(self, first_id: int, sizes: tuple[int, ...] = CONTEXT_SIZES):
        self._sizes = sorted(sizes)
        self._tiers: dict[int, list[tuple]] = {size: [] for size in self._sizes}
        self._tokens = dict.fromkeys(self._sizes, 0)
        self._next_id = self._next_group = first_id
        self._groups: dict[int, tuple[int, int]] = {}
        self._number = 0
        self.rows: list[tuple] = []

    def _emit(self, pieces: list[tuple], size: int) -> None:
        group, tokens = self._groups.get(size, (None, STEP_TOKENS))
        if tokens + size > STEP_TOKENS:
            group, tokens = self._next_group, 0
            self._next_group += 1
        self._groups[size] = (group, tokens + size)
        offset = 0
        for length, _, doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, length, ids, doc_tokens, self._next_id, offset, size, group))
            offset += length
        self._next_id += 1

    @property
    def stock(self) -> int:
        """Tokens that no window holds yet."""
        return sum(self._tokens.values())

    def _keep(self, rest: tuple) -> None:
        size = next(size for size in self._sizes if size >= rest[0])
        insort(self._tiers[size], rest)
        self._tokens[size] += rest[0]

    def _pop(self, size: int, at: int) -> tuple:
        rest = self._tiers[size].pop(at)
        self._tokens[size] -= rest[0]
        return rest

    def _split(self, rest: tuple, length: int) -> tuple[tuple, tuple]:
        total, number, doc_id, start, ids, doc_tokens = rest
        cut = length * ID_BYTES
        return ((length, number, doc_id, start, ids[:cut], doc_tokens),
                (total - length, number, doc_id, start + length, ids[cut:], doc_tokens))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        largest = self._sizes[-1]
        total = len(ids) // ID_BYTES
        self._number += 1
        rest = (total, self._number, doc_id, 0, ids, total)
        while rest[0] >= largest:
            window, rest = self._split(rest, largest)
            self._emit([window], largest)
        if rest[0]:
            self._keep(rest)

    def _take(self, sizes: list[int], room: int) -> tuple:
        """The longest rest of at most ``room`` tokens; if all are longer, the first part of the shortest."""
        for size in reversed(sizes):
            found = bisect_right(self._tiers[size], room, key=lambda rest: rest[0])
            if found:
                return self._pop(size, found - 1)
        part, left = self._split(self._pop(next(size for size in sizes if self._tiers[size]), 0), room)
        self._keep(left)
        return part

    def pack(self, last: bool = False) -> None:
        """Pack the stock; what fills no window stays, or, at the ``last`` call, goes into halving windows."""
        for at in range(len(self._sizes) - 1, -1, -1):
            size, sizes = self._sizes[at], self._sizes[:at + 1]
            while self._tiers[size] and sum(self._tokens[x] for x in sizes) >= size:
                self._fill(size, sizes)
        size = self._sizes[-1]
        while last and self.stock:
            while size > self.stock:
                size //= 2
            self._fill(size, self._sizes)

    def _fill(self, size: int, sizes: list[int]) -> None:
        pieces, room = [], size
        while room:
            pieces.append(self._take(sizes, room))
            room -= pieces[-1][0]
        self._emit(pieces, size)


def pack_documents(docs: DataFrame, tokenizer_path: str, sizes: tuple[int, ...] = CONTEXT_SIZES) -> DataFrame:
    """Pieces of the tokenised documents (doc_id, text) with their places in training sequences.

    ``sizes`` are powers of two. A document is its ids and one end id; a null or empty text has the end id
    alone. Repeated rows are packed as often as they occur; other columns are left out. Each id lies in
    exactly one piece, and each sequence is full at a power-of-two length.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = WindowPacker(TaskContext.get().partitionId() << 32, sizes)
        end = _END_ID.to_bytes(ID_BYTES, "little")

        def finished() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            return pa.record_batch([pa.array(x, type=f.type) for x, f in zip(zip(*rows), PIECES)], schema=PIECES)

        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder(tokenizer_path).encode(texts)):
                packer.add(doc_id, ids + end)
                if packer.stock >= _STOCK_TOKENS:
                    packer.pack()
                if len(packer.rows) >= 5000:
                    yield finished()
        encoder(tokenizer_path).forget()
        packer.pack(last=True)
        if packer.rows:
            yield finished()

    return docs.select("doc_id", "text").mapInArrow(run, _PIECES_DDL)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed for training, each piece with a checksum of its ids in place of the ids.

    The tokenizer files are in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context_size", "step_group")
