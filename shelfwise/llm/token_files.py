"""Binary files of token ids, compressed block by block, and their reader.

A file holds segments, each led by its counts, then the document ids and lengths, then for each block its
words and checksum, then the coded words; a line feed closes a segment. Files are in ascending document
order: every document in a file comes before those of the next.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.id_coder import decode_ids, encode_ids
from shelfwise.llm.storage import read_binary, stored, write_binary
from shelfwise.llm.tokens import ID_BYTES, encoder, tokenizer_file
from shelfwise.session import run_dir

_HEAD = struct.Struct("<4sIIQQ")  # mark, documents, blocks, ids, coded words
_MARK = b"TID2"
_SEGMENT_IDS = 8_000_000
_SEGMENTS_A_FILE = 30
_NO_ID = -(1 << 63)  # stands for a null document id


def _segment(doc_ids: list[int | None], texts: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(texts), "<u4")
    coded, words, checksums = encode_ids(ids)
    return b"".join([
        _HEAD.pack(_MARK, len(texts), len(words), len(ids), len(coded)),
        np.array([_NO_ID if x is None else x for x in doc_ids], "<i8").tobytes(),
        np.array([len(x) // ID_BYTES for x in texts], "<u4").tobytes(),
        words.astype("<u4").tobytes(), checksums.astype("<u4").tobytes(), coded.astype("<u2").tobytes(),
    ])


def read_segments(content: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their lengths and all their ids, segment by segment; damage raises ValueError."""
    at = 0

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, count, at)
        at += found.nbytes
        return found

    while at < len(content):
        mark, documents, blocks, total, coded = _HEAD.unpack_from(content, at)
        if mark != _MARK:
            raise ValueError(f"no segment begins at byte {at}")
        at += _HEAD.size
        doc_ids, lengths = take("<i8", documents), take("<u4", documents)
        words, checksums = take("<u4", blocks), take("<u4", blocks)
        yield doc_ids, lengths, decode_ids(take("<u2", coded), words.astype(np.int64), checksums, total)
        at += 1


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0) -> None:
    """Tokenise the whole texts of ``docs`` (doc_id, text) into files below ``path``, in doc_id order.

    Each document ends with ``end_id``; a null or empty text has that id alone. Repeated rows are written as
    often as they occur, a null doc_id comes first, and other columns are left out. No documents: no segments.
    """
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0

        def read() -> Iterator[str | None]:
            for batch in batches:
                doc_ids.extend(batch.column(0).to_pylist())
                yield from (text.as_py() for text in batch.column(1))

        for ids in encoder(tokenizer_path).encode(read()):  # over all batches: long steps cost less a text
            texts.append(ids + end)
            size += len(texts[-1])
            if size >= _SEGMENT_IDS * ID_BYTES:
                yield pa.record_batch([pa.array([_segment(doc_ids[:len(texts)], texts)], pa.binary())], ["segment"])
                del doc_ids[:len(texts)]
                texts, size = [], 0
        if texts:
            yield pa.record_batch([pa.array([_segment(doc_ids, texts)], pa.binary())], ["segment"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_binary(ordered.mapInArrow(run, "segment binary"), "segment", path, values_a_file=_SEGMENTS_A_FILE)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, ids (32-bit little-endian), n_tokens, and the file and place
    (``start``: ids before the document in its file)."""
    schema = pa.schema([("file", pa.string()), ("doc_id", pa.int64()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1), strict=True):
                start = 0
                for doc_ids, lengths, ids in read_segments(memoryview(content.as_buffer())):
                    ends = np.cumsum(lengths, dtype=np.int64)
                    offsets = np.concatenate([[0], ends]) * ID_BYTES
                    data = pa.Array.from_buffers(pa.binary(), len(ends), [
                        None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ids.tobytes())])
                    yield pa.record_batch([
                        pa.array([file.as_py()] * len(ends), pa.string()),
                        pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(start + ends - lengths),
                        pa.array(lengths.astype(np.int64)), data], schema=schema)
                    start += int(ends[-1])

    return read_binary(spark, path).mapInArrow(run, "file string, doc_id long, start long, n_tokens long, ids binary")


def tokenised_document_places(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and read back where each lies in the whole sequence of ids.

    The tokenizer files are in ``tokenizer_dir``, by default the folder named by TOKENIZER_DIR.
    """
    path = run_dir(spark, "token_files")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_token_files(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir), path)
    places = stored(read_token_files(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token_places")
    files = places.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("total"))
    before = Window.orderBy(F.col("first").asc_nulls_first(), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return places.join(offsets, "file").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
