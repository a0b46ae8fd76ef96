"""Writes for the layered store: whole snapshots and per-date partitions.

* A snapshot (silver) is replaced as a whole on every run.
* A dated area (bronze) is partitioned by its date column and written with dynamic partition overwrite:
  the job writes into a staging folder and moves each date's folder into place at commit, so a rerun
  replaces exactly the dates it carries, other dates stay untouched, and a job stopped part way leaves
  the committed dates as they were.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").options(**(options or {})).format(fmt).save(path)


def cluster_for_partitions(df: DataFrame, by: Sequence[str], spread_by: str | None = None,
                           files_per_partition: int = 1) -> DataFrame:
    """Shuffle rows so each output partition is written by few tasks (few files, not one per task).

    ``spread_by`` with ``files_per_partition > 1`` splits a large partition value over that many tasks
    (by a hash of ``spread_by``), so one hot date does not land in a single task.
    """
    cols = [F.col(c) for c in by]
    if spread_by is not None and files_per_partition > 1:
        cols.append(F.pmod(F.xxhash64(spread_by), F.lit(files_per_partition)))
    # a fixed task count: adaptive coalescing would otherwise put all partition values of a small
    # result into one task, which then opens one file after the other
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *cols)


def overwrite_partitions(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet",
                         options: dict | None = None, spread_by: str | None = None,
                         files_per_partition: int = 1) -> None:
    """Replace only the partitions (values of ``by``) present in ``df``; others stay as they are."""
    df = cluster_for_partitions(df, by, spread_by, files_per_partition)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**(options or {}))
     .partitionBy(*by).format(fmt).save(path))


def overwrite_dates(df: DataFrame, dates: Sequence[dt.date], path: str, date_col: str = "batch_date") -> None:
    """Replace the partitions of all ``dates`` in the Parquet table at ``path`` by the rows of ``df``.

    Writing replaces only partitions that get rows. A date that has none any more then gets an empty file in place of its
    old ones.
    """
    written = Observation()
    overwrite_partitions(df.observe(written, F.array_join(F.collect_set(F.col(date_col).cast("string")), ",").alias("dates")),
                         path, [date_col])
    left = {str(day) for day in dates} - set((written.get["dates"] or "").split(","))
    if not left:
        return
    spark = df.sparkSession
    stored = spark.read.schema(df.schema).parquet(path).select(F.col(date_col).cast("string").alias("day")).distinct()
    for day in sorted(left & {r.day for r in stored.collect()}):
        spark.createDataFrame([], df.drop(date_col).schema).write.mode("overwrite").parquet(f"{path}/{date_col}={day}")


def overwrite_json_dates(df: DataFrame, dates: Sequence[dt.date], path: str, date_col: str = "batch_date") -> None:
    """Replace the partitions of all ``dates`` by the rows of ``df`` as JSON lines, one object a row.

    A date without rows must lose its old ones too, but only partitions that are written get replaced. So each
    date also gets a blank line, which JSON readers skip.
    """
    fields = F.struct(*[c for c in df.columns if c != date_col])
    lines = df.select(F.to_json(fields, {"dateFormat": "yyyy-MM-dd", "ignoreNullFields": "false"}).alias("value"),
                      date_col)
    blank = df.sparkSession.createDataFrame([("", day) for day in dates], f"value string, {date_col} date")
    overwrite_partitions(lines.union(blank), path, [date_col], fmt="text")
