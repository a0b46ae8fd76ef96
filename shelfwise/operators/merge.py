"""Keyed upsert into a Parquet table split into hash buckets.

A key lives in bucket ``hash modulo buckets``. Merging a batch reads only the buckets it touches, keeps one row per
key (latest ``order_col``, the batch winning ties) and writes these buckets as a new version beside the old one. One
log entry then switches all of them (see ``operators.versions``): a merge stopped anywhere before leaves the table as
it was, and merging the same batch again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from shelfwise.operators.versions import current_parts, make_current

BUCKET = "bucket"


def _write_merged(batch: DataFrame, target_path: str, key: str, order_col: str, buckets: int,
                  batch_order: str | None) -> tuple[str, set[int]]:
    """Write the touched buckets, merged with ``batch``, to a new folder; returns it and their numbers."""
    spark = batch.sparkSession
    cols = [c for c in batch.columns if c != batch_order]
    rank = F.col(batch_order) if batch_order else F.lit(0)
    rank_type = batch.schema[batch_order].dataType if batch_order else IntegerType()
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias(BUCKET)
    # precedence among rows of one key with equal order_col: batch rows over stored rows, later batches first
    rows = batch.select(*cols, bucket, F.struct(F.lit(1).alias("new"), rank.alias("rank")).alias("_src"))
    touched = {r[BUCKET] for r in rows.select(BUCKET).distinct().collect()}
    stored = [f"{folder}/{BUCKET}={part}" for part, folder in current_parts(spark, target_path).items()
              if part in touched]
    if stored:
        source = F.struct(F.lit(0).alias("new"), F.lit(None).cast(rank_type).alias("rank"))
        old = spark.read.schema(batch.select(*cols).schema).parquet(*stored)
        rows = rows.unionByName(old.select(*cols, bucket, source.alias("_src")))
    latest = Window.partitionBy(key).orderBy(F.col(order_col).desc_nulls_last(), F.col("_src").desc())
    merged = rows.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn", "_src")
    folder = uuid.uuid4().hex
    merged.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{target_path}/{folder}")
    return folder, touched


def upsert(batch: DataFrame, target_path: str, key: str, order_col: str, buckets: int = 16,
           batch_order: str | None = None) -> None:
    """Merge ``batch`` into the keyed table at ``target_path`` (created on first use).

    A key's row is replaced only by a row with a later or equal ``order_col``. ``batch_order`` names a
    column of ``batch`` that orders several change batches merged at once (a later batch wins a tie), so
    merging batches together gives the same table as merging them one after another.
    """
    folder, touched = _write_merged(batch, target_path, key, order_col, buckets, batch_order)
    if touched:
        make_current(batch.sparkSession, target_path, folder, touched)


def read_keyed(spark: SparkSession, target_path: str) -> DataFrame:
    """The current rows of the keyed table."""
    return spark.read.parquet(*[f"{folder}/{BUCKET}={part}"
                                for part, folder in current_parts(spark, target_path).items()])
