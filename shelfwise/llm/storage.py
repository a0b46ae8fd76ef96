"""Tables and raw files that a job keeps in the shared folder of the session (``spark.checkpoint.dir``).

Spark writes and commits all of them, so any store it can reach will do, and a lost executor costs a
repeated task, not the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import run_dir


_SETTINGS = {
    # A query's shuffle files go when it ends, not when the driver collects its garbage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Texts and arrays are long rows: batches for Python are bounded by their size, not only by their rows.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _settings_for_long_rows(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: it is computed once, and its lineage ends here."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    with _settings_for_long_rows(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_binary(df: DataFrame, column: str, path: str, compression: str = "none", end: str = "\n",
                 values_a_file: int = 0) -> None:
    """Write a binary column as raw files, each value followed by ``end``.

    A partition is one file, or, if given, one for every ``values_a_file`` values: readers take a file in one piece.
    """
    with _settings_for_long_rows(df.sparkSession):
        df.select(F.col(column).cast("string").alias("value")).write.options(
            compression=compression, lineSep=end, maxRecordsPerFile=values_a_file).text(path)


def read_binary(spark: SparkSession, path: str) -> DataFrame:
    """The raw files below ``path``: columns path and content."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
