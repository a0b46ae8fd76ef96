"""Session settings and the shared work folder.

Every job that writes (bronze, silver, quarantine, checkpoints) writes below one shared folder. On a
cluster that is the folder the cluster names in ``spark.checkpoint.dir`` (HDFS, S3, ...); the jobs read
it from the session and never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from runtime sizes,
# splits skewed shuffle partitions (one patron or one product can hold a large share of the rows)
# and coalesces small partitions after aggregation.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings can only be set at session start
            pass
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (also used for reliable checkpoints)."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder (HDFS/S3/NFS) for the jobs' output"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/shelfwise/{job}/{uuid.uuid4().hex}"


def lasting_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder below the shared one where the tables made from ``tables_dir`` stay from run to run."""
    source = hashlib.sha256(tables_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/shelfwise/tables/{source}"
