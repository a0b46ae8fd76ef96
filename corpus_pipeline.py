"""The corpus pipeline: from raw documents to packed training sequences, one stage after the other.

Each stage takes the documents that the stage before kept. Its result is written as Parquet in the session's
shared folder and read again, so a later failure repeats one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.decontamination import find_benchmark_passages
from shelfwise.llm.near_duplicates import near_duplicate_classes
from shelfwise.llm.packing import pack_documents
from shelfwise.llm.storage import stored
from shelfwise.llm.tokens import tokenizer_file
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity

TOXIC_FROM = 0.5


def _judged(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` that ``judge`` adds columns to and ``condition`` then keeps.

    All columns come out as they were, though they be named like those that are added.
    """
    names = [name if name in ("doc_id", "text") else f"own_{i}" for i, name in enumerate(docs.columns)]
    return judge(docs.toDF(*names)).where(condition).select(*names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity is below 0.5, by a model of the labelled documents."""
    model = fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return _judged(docs, lambda rows: score_toxicity(rows, model), f"toxicity < {TOXIC_FROM}")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id; repeated rows become one.

    Documents without an id belong to no class and stay.
    """
    kept = near_duplicate_classes(docs).where("doc_id = class_id").select("doc_id")
    found = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return found.union(docs.where("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no passage of a benchmark item."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _judged(docs, lambda rows: find_benchmark_passages(rows, items), "size(hit_spans) = 0")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents, with their token ids and places in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
