"""Tables at a lasting place, kept in versions: a run writes a new folder, then one log entry makes it current.

Readers follow the log, so they find the old table or the new one, whole, wherever a job stops. A table may have
numbered parts (hash buckets, say); an entry then replaces only the parts it names. Nothing is overwritten or
removed here; :func:`outdated_folders` names what whoever tidies the store may drop.
One job at a time may write a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOG_DDL = "number BIGINT, folder STRING, parts ARRAY<INT>"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there is no such path yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def current_parts(spark: SparkSession, path: str) -> dict[int, str]:
    """The current folder of each part of the table at ``path``; empty if nothing was written yet."""
    log = read_if_written(spark, f"{path}/log", _LOG_DDL)
    if log is None:
        return {}
    newest = (log.select("number", "folder", F.explode("parts").alias("part"))
              .groupBy("part").agg(F.max_by("folder", "number").alias("folder")))
    return {r.part: f"{path}/{r.folder}" for r in newest.collect()}


def outdated_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of the table at ``path`` that were current once and hold no current part any more, oldest first.

    Age says nothing here: a table that is rarely written has an old folder that is current. Readers that started before
    the last switch may still use its predecessor.
    """
    log = read_if_written(spark, f"{path}/log", _LOG_DDL)
    if log is None:
        return []
    current = set(current_parts(spark, path).values())
    folders = [f"{path}/{r.folder}" for r in log.select("number", "folder").orderBy("number").collect()]
    return [folder for folder in folders if folder not in current]


def make_current(spark: SparkSession, path: str, folder: str, parts: Iterable[int] = (0,)) -> None:
    """Switch the named parts to ``folder``, a complete folder below ``path``, by one new log file."""
    log = read_if_written(spark, f"{path}/log", _LOG_DDL)
    last = 0 if log is None else log.agg(F.max("number")).first()[0]
    entry = spark.createDataFrame([(last + 1, folder, sorted(parts))], _LOG_DDL)
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")


def replace_table(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> str:
    """Write ``df`` as the new version of the table at ``path`` and return its folder."""
    folder = uuid.uuid4().hex
    df.write.options(**(options or {})).format(fmt).save(f"{path}/{folder}")
    make_current(df.sparkSession, path, folder)
    return f"{path}/{folder}"
