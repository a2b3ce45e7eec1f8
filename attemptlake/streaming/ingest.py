"""Incremental ingest: landed feed batches are loaded as they arrive.

The stream keeps no state of its own. Each micro-batch is handled by
``BatchHandler`` in ``foreachBatch``: the records are validated, the
rejected ones quarantined, and the new attempts appended to the table, which
is itself the duplicate memory (no watermark, so late and re-delivered
records are never dropped for lateness). A micro-batch holding several batch
days is loaded as if they came one after another in ascending order.

A batch day may be landed in any number of files. Its day is then announced:
one small row in the folder of completed days. The stream follows the
announcements, and the handler reads each announced day whole, so the checks and
the rule that the first record wins always see the full batch. Several days
announced together are loaded in ascending order of the day.

Exactly once: the checkpoint records which announcements each micro-batch
covered, and every write a handler makes is idempotent. Quarantine, report,
summary and per-day metrics replace whole partitions, and a replayed append
adds nothing because its keys are already stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from attemptlake.operators.report import daily_report
from attemptlake.operators.validate import annotated, run_summary, valid_rows
from attemptlake.plans.load import append_new, clustered, held, write_partitions, write_quarantine, write_report
from attemptlake.schema import FEED
from attemptlake.sources.feed import attempts_table


@dataclass
class IngestPaths:
    """Outputs of the ingest; any left as None is not maintained."""

    table: str | None = None
    quarantine: str | None = None
    valid: str | None = None
    report: str | None = None
    summary: str | None = None
    day_metrics: str | None = None


def day_metrics(table: DataFrame) -> DataFrame:
    """Per dt: exact distinct students and attempts."""
    return table.groupBy("dt").agg(
        F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("attempt_cnt")
    )


def _path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


class BatchHandler:
    """``foreachBatch`` function that loads the batch days of one micro-batch."""

    def __init__(self, landing_path: str, paths: IngestPaths):
        self.landing_path = landing_path
        self.paths = paths

    def __call__(self, completed: DataFrame, batch_id: int) -> None:
        spark = completed.sparkSession
        p = self.paths
        # One row per batch day: bounded by the calendar.
        days = sorted({r.batch_date for r in completed.select("batch_date").distinct().collect()})
        if not days:
            return
        landed = spark.read.schema(FEED).parquet(self.landing_path).where(F.col("batch_date").isin(*days))
        ann = held(annotated(landed.select("batch_date", "seq", "payload")))
        try:
            if p.quarantine:
                write_quarantine(ann, p.quarantine, days=days)
            if p.summary:
                write_partitions(run_summary(ann), p.summary, "batch_date", days=days)
            valid = valid_rows(ann)
            if p.valid:
                write_partitions(valid, p.valid, "batch_date", days=days)
            if p.report:
                write_report(daily_report(valid), p.report, days=days)
            if p.table:
                result = append_new(spark, valid, p.table)
                if p.day_metrics:
                    self._refresh_days(spark, result.days)
        finally:
            ann.unpersist()

    def _refresh_days(self, spark: SparkSession, days: list) -> None:
        """Recompute the metrics of the days this micro-batch touched, reading
        only those table partitions; all days until a first write succeeded."""
        table = attempts_table(spark, self.paths.table)
        if _path_exists(spark, f"{self.paths.day_metrics}/_SUCCESS"):
            if not days:
                return
            table = table.where(F.col("dt").isin(days))
        write_partitions(day_metrics(table), self.paths.day_metrics, "dt")


def land_days(feed: DataFrame, landing_path: str, completed_path: str) -> None:
    """Land whole batch days, in as many files as needed, and then announce them."""
    feed = feed.select(*FEED.names)
    clustered(feed, "batch_date").write.mode("append").partitionBy("batch_date").parquet(landing_path)
    days = feed.select("batch_date").distinct().where("batch_date is not null")
    days.coalesce(1).sortWithinPartitions("batch_date").write.mode("append").parquet(completed_path)


def start_ingest(
    spark: SparkSession,
    landing_path: str,
    completed_path: str,
    checkpoint: str,
    paths: IngestPaths,
    max_files_per_trigger: int | None = None,
    handler: BatchHandler | None = None,
) -> StreamingQuery:
    """Load every batch day announced under ``completed_path``, then stop
    (``availableNow``). The days' records lie under ``landing_path`` (parquet,
    in ``batch_date=`` folders). ``max_files_per_trigger`` limits the
    announcements of one micro-batch; a day is never divided."""
    reader = spark.readStream.schema(T.StructType([FEED["batch_date"]]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(completed_path)
        .writeStream.foreachBatch(handler or BatchHandler(landing_path, paths))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_ingest(
    spark: SparkSession, landing_path: str, completed_path: str, checkpoint: str, paths: IngestPaths, **kw
) -> None:
    """Run the ingest until every announced day is loaded; raise on failure."""
    query = start_ingest(spark, landing_path, completed_path, checkpoint, paths, **kw)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest stopped with an error: {query.exception()}")
