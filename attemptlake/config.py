"""Session settings and shared work folders.

Jobs that write intermediate or result tables place them under the shared
folder the cluster names in ``spark.checkpoint.dir``; it must be visible to
every executor (HDFS, S3, a shared mount). Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution (runtime coalescing,
# broadcast conversion of small aggregates and skew splitting), and dynamic
# partition overwrite so a rerun replaces only the partitions it writes.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def apply_recommended(spark: SparkSession) -> None:
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


_named: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the shared folder (not created yet)."""
    path = f"{shared_dir(spark)}/attemptlake/{name}-{uuid.uuid4().hex[:12]}"
    _named.add(path)
    return path


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this process.

    Long jobs drop the tables of finished steps this way. Any other path is
    refused, so data that was there before is never touched."""
    if path not in _named:
        raise ValueError(f"{path} is not a work folder of this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _named.discard(path)


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    folder and return a scan of it.

    Used where one expensive result feeds several branches of a plan: it is
    computed once, later steps read only the columns they need, and the
    lineage is cut, so a lost executor does not force recomputation."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
