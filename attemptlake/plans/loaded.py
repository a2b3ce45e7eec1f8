"""The loaded attempts table of a source folder, shared by all jobs of a session.

Charts and analyses read the table that a load leaves behind, not the feed. The first
of them loads it; the others find it. It is loaded anew when the source files change
and deleted when the process ends.
"""

from __future__ import annotations

import atexit

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from attemptlake import config
from attemptlake.operators.validate import validate_attempts
from attemptlake.plans.load import table_after_load
from attemptlake.schema import FEED
from attemptlake.sources.feed import attempts_table, read_feed

#: Work folder of each loaded table, by application and state of its source files.
_tables: dict[tuple, str] = {}


def _state(spark: SparkSession, path: str) -> tuple:
    """What changes when files at ``path`` are added or replaced."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return path, None
    content = fs.getContentSummary(folder)
    return path, content.getLength(), content.getFileCount(), fs.getFileStatus(folder).getModificationTime()


def _load(spark: SparkSession, feed_path: str, stored_path: str) -> str:
    """Load every batch onto the stored attempts, as a new table partitioned by ``dt``."""
    # The valid rows are read several times: for counts by batch and day, and for the load.
    aside = config.new_work_dir(spark, "valid")
    validate_attempts(read_feed(spark, feed_path).select(*FEED.names[:3])).write.parquet(aside)
    path = config.new_work_dir(spark, "attempts")
    table = table_after_load(spark.read.parquet(aside), attempts_table(spark, stored_path))
    table.write.partitionBy("dt").parquet(path)
    config.remove_work_dir(spark, aside)
    return path


def loaded_attempts(spark: SparkSession, feed_path: str, stored_path: str) -> DataFrame:
    """The attempts table after loading all of the feed onto the stored attempts."""
    key = spark.sparkContext.applicationId, _state(spark, feed_path), _state(spark, stored_path)
    if key not in _tables:
        _tables[key] = _load(spark, feed_path, stored_path)
        atexit.register(_forget, spark, key)
    return attempts_table(spark, _tables[key])


def _forget(spark: SparkSession, key: tuple) -> None:
    try:
        if path := _tables.pop(key, None):
            config.remove_work_dir(spark, path)
    except (Py4JError, OSError):
        # Spark has ended before the process; the shared folder's owner clears what is left.
        pass
