"""Database extracts over JDBC.

A whole table is read in parallel key ranges: Spark issues one ``SELECT ... WHERE key >= lo AND key < hi``
per range (the first range also takes NULL keys), so every row is read exactly once whatever the number
of ranges. A custom query is read through ``dbtable="(<query>) q"`` so that it can be partitioned too;
values are bound through ``predicates``/pushed filters, never spliced into the query text by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table (``table``) or a query result (``query``) from a database; exactly one must be given.

    With ``partition_column`` the read is split into ``num_partitions`` ranges between ``lower`` and
    ``upper`` (values outside the bounds fall into the first and last range).
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    source = table if table is not None else f"({query}) q"
    reader = reader.option("dbtable", source)
    if partition_column is not None:
        if lower is None or upper is None:
            raise ValueError("partitioned reads need lower and upper bounds of the key")
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower)
                  .option("upperBound", upper).option("numPartitions", num_partitions))
    return reader.load()
