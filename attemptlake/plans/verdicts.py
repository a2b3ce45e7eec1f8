"""The history of every attempt's verdict, kept as a table.

The attempts table keeps the first verdict of an attempt. The platform sends some
attempts again, now and then with another verdict. This table holds one row per
version: a run of reports in a row with the same verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attemptlake import config
from attemptlake.operators.constraints import passing_batches
from attemptlake.operators.dedup import keyed
from attemptlake.plans.load import path_exists, write_partitions
from attemptlake.schema import NATURAL_KEY

#: ``last_batch`` is the newest batch among a version's reports.
HISTORY = (
    "user_id string, attempt_type string, created_at timestamp_ntz, version_no int, is_correct boolean, "
    "valid_from date, valid_to date, report_cnt bigint, last_batch date, dt date"
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The history table; before its first update it has no rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY)
    return spark.read.schema(HISTORY).parquet(path)


def _continued(latest: DataFrame, reports: DataFrame) -> DataFrame:
    """The latest version of each attempt, followed by those that ``reports`` open."""
    known = latest.select(
        *NATURAL_KEY, "is_correct", "version_no", "valid_from", "report_cnt", F.col("last_batch").alias("batch_date"),
        F.lit(None).cast("bigint").alias("seq"),
    )
    new = reports.select(
        *NATURAL_KEY, "is_correct", F.lit(None).cast("int").alias("version_no"), F.col("batch_date").alias("valid_from"),
        F.lit(1).cast("bigint").alias("report_cnt"), "batch_date", "seq",
    )
    attempt = Window.partitionBy(*NATURAL_KEY)
    is_new = F.col("version_no").isNull()
    order = attempt.orderBy(is_new, "batch_date", "seq")
    # An attempt that is known has had its stored row and all batches up to its last one.
    seen = F.max(F.struct((~is_new).alias("known"), F.when(~is_new, F.col("batch_date")).alias("batch"))).over(attempt)
    rows = known.unionByName(new).withColumn("seen", seen)
    due = F.coalesce(F.col("batch_date") > F.col("seen.batch"), F.col("batch_date").isNotNull())
    rows = rows.where(~is_new | ~F.col("seen.known") | due)
    changed = F.when(F.row_number().over(order) == 1, is_new).otherwise(
        ~F.col("is_correct").eqNullSafe(F.lag("is_correct").over(order))
    )
    rows = rows.withColumn("changed", changed.cast("int"))
    number = F.coalesce(F.max("version_no").over(attempt), F.lit(0)) + F.sum("changed").over(order)
    versions = rows.withColumn("number", number.cast("int")).groupBy(*NATURAL_KEY, F.col("number").alias("version_no")).agg(
        F.first("is_correct").alias("is_correct"),
        F.min_by("valid_from", F.struct(is_new, "batch_date", "seq")).alias("valid_from"),
        F.sum("report_cnt").alias("report_cnt"),
        F.max("batch_date").alias("last_batch"),
    )
    following = F.lead("valid_from").over(attempt.orderBy("version_no"))
    return versions.withColumn("valid_to", following).withColumn("dt", F.to_date("created_at"))


def _update(spark: SparkSession, path: str, reports: DataFrame) -> None:
    # One value per calendar day that the reports touch.
    days = [r.dt for r in reports.select(F.to_date("created_at").alias("dt")).distinct().collect()]
    if not days:
        return
    held = read_history(spark, path).where(F.col("dt").isin(days))
    newest = F.max("version_no").over(Window.partitionBy(*NATURAL_KEY))
    held = held.withColumn("latest", F.col("version_no") == newest)
    closed, latest = (held.where(w).drop("latest") for w in (~F.col("latest"), F.col("latest")))
    aside = config.new_work_dir(spark, "verdicts")
    closed.unionByName(_continued(latest, reports)).write.parquet(aside)
    write_partitions(spark.read.parquet(aside), path, "dt")
    config.remove_work_dir(spark, aside)


def start_history(spark: SparkSession, path: str, table: DataFrame) -> None:
    """Begin a history with the verdicts of an attempts table, whose batches are not known."""
    unknown = F.lit(None).cast("date").alias("batch_date")
    _update(spark, path, table.select(*NATURAL_KEY, "is_correct", unknown, F.col("id").alias("seq")))


def record_verdicts(spark: SparkSession, path: str, valid: DataFrame) -> None:
    """Add the reports of one or more batches to the history at ``path``.

    Only days with attempts in these batches are read and written again. Batches
    that break the table's column rules add nothing, and rows with equal ``seq``
    count once. Batches come in ascending order: for each attempt, those up to its
    last recorded batch count as applied, so a repeated or resumed update changes
    nothing. Several batches at once give the same history as one after the other."""
    rows = keyed(valid)
    rows = rows.join(F.broadcast(passing_batches(rows)), "batch_date", "left_semi")
    aside = config.new_work_dir(spark, "reports")
    rows.dropDuplicates([*NATURAL_KEY, "batch_date", "seq"]).write.parquet(aside)
    _update(spark, path, spark.read.parquet(aside))
    config.remove_work_dir(spark, aside)
