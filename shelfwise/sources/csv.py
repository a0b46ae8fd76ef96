"""CSV as a relational database export writes it, read back without loss.

A database ``COPY ... CSV HEADER`` export quotes fields with double quotes and escapes an inner quote by
doubling it; fields may hold commas, backslashes and line breaks. Spark's defaults would shift columns
(backslash escape), merge NULL with the empty string, trim blanks on write and keep only milliseconds of
a timestamp. The option sets below avoid all of that: NULL is written as an empty field, the empty string as
``""``, and line breaks are read as part of quoted fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"

COPY_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": DATE_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An unquoted empty field reads as the NULL marker; a zero character is in no database text, so no value equals it.
COPY_READ_OPTIONS = {**COPY_OPTIONS, "multiLine": "true", "mode": "FAILFAST", "emptyValue": "", "nullValue": "\0"}


def write_copy_csv(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite",
                   spread_by: str | None = None, files_per_partition: int = 1) -> None:
    """Write ``df`` as COPY-style CSV with a header row (one part file per task, no single-file funnel).

    With ``partition_by`` and ``mode="overwrite"`` only the partitions present in ``df`` are replaced;
    rows are first clustered by partition value (see ``cluster_for_partitions``).
    """
    if partition_by:
        from shelfwise.operators.writes import cluster_for_partitions
        df = cluster_for_partitions(df, partition_by, spread_by, files_per_partition)
    writer = df.write.mode(mode).options(**COPY_OPTIONS)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.csv(path)


def read_copy_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read COPY-style CSV with a fixed schema (no inference pass, no type drift between files)."""
    return spark.read.schema(schema).options(**COPY_READ_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV with column types inferred from the data (one extra pass over the input)."""
    opts = {**COPY_READ_OPTIONS, "inferSchema": "true"}
    opts.pop("mode")
    return spark.read.options(**opts).csv(path)
