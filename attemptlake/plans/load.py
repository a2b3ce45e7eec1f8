"""Idempotent loading of validated batches into the attempts table.

Loading batches one after another in ascending batch_date is equivalent to
one declarative plan: a natural key not already stored is inserted from the
earliest *passing* batch that holds it, with that batch's lowest-seq row. So
any number of batches is loaded with one anti-join and one append, and the
result equals a sequential load. The table is the duplicate memory: loading
the same batches again appends nothing.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F

from attemptlake.operators.constraints import check_constraints, passing_batches
from attemptlake.operators.dedup import assign_ids, drop_stored, first_per_key, keyed, max_id, normalize_user_id
from attemptlake.operators.validate import rejected_rows, valid_rows
from attemptlake.schema import NATURAL_KEY, REPORT, REPORT_HEADER, TABLE_COLUMNS
from attemptlake.sources.feed import attempts_table

#: Rows of a day that stay together in a whole-table load, and rows that one of its tasks sorts.
PART_ROWS = 200_000
TASK_ROWS = 500_000


def new_rows(valid: DataFrame, table: DataFrame, base: Column | None = None) -> DataFrame:
    """Rows that loading ``valid`` (one or more batches) appends to ``table``.

    Batches failing their column rules contribute nothing. Output: the
    table's columns plus ``batch_date`` and ``seq``.
    """
    fresh = drop_stored(first_per_key(_passing_keyed(valid), normalized=True), table)
    return assign_ids(fresh, max_id(table) if base is None else base)


def _passing_keyed(valid: DataFrame) -> DataFrame:
    """Key-partitioned valid rows of the batches that pass their column rules.

    The passing batches are one row per batch day, so broadcasting them to
    the semi-join is bounded and keeps the key partitioning."""
    k = keyed(valid)
    return k.join(F.broadcast(passing_batches(k)), "batch_date", "left_semi")


def table_after_load(valid: DataFrame, table: DataFrame, with_ids: bool = True) -> DataFrame:
    """The whole table after loading ``valid``: stored rows unchanged plus new ones.

    Every row moves once, to the others of its day, or of a part of a large day. There
    the stored rows come first and a new row stays if it is the first of its natural
    key. The result is grouped and sorted by ``dt``, ready for a partitioned write.
    ``valid`` is read several times, so it should be a written table. Ids increase
    as in ``assign_ids``; the gaps also cover the rows that are left out. Metrics that
    never read ``id`` pass ``with_ids=False`` and have it null on the new rows."""
    good = valid.join(F.broadcast(passing_batches(valid)), "batch_date", "left_semi")
    new = assign_ids(good, max_id(table)) if with_ids else good.withColumn("id", F.lit(None).cast("bigint"))
    new = new.withColumn("user_id", normalize_user_id(F.col("user_id"))).withColumn("dt", F.to_date("created_at"))
    old = table.select(*TABLE_COLUMNS, F.lit(None).cast("date").alias("batch_date"), F.lit(None).cast("bigint").alias("seq"), F.lit(True).alias("_stored"))
    rows = old.unionByName(new.select(*TABLE_COLUMNS, "batch_date", "seq", F.lit(False).alias("_stored")))
    # One row per calendar day.
    days = table.select("dt").unionByName(valid.select(F.to_date("created_at").alias("dt"))).groupBy("dt").agg(F.count(F.lit(1)).alias("_n"))
    total = days.agg(F.sum("_n")).first()[0] or 0
    parts = days.select("dt", F.ceil(F.col("_n") / PART_ROWS).alias("_parts"))
    part = F.pmod(F.xxhash64(*NATURAL_KEY), "_parts").alias("_part")
    dealt = rows.join(F.broadcast(parts), "dt", "left").select(*rows.columns, part)
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_ROWS))
    first = Window.partitionBy("dt", "_part", *NATURAL_KEY).orderBy("batch_date", "seq")
    placed = dealt.repartition(tasks, "dt", "_part").withColumn("_place", F.row_number().over(first))
    return placed.where(F.col("_stored") | (F.col("_place") == 1)).select(*TABLE_COLUMNS)


def redelivered_attempts(valid: DataFrame, table: DataFrame) -> DataFrame:
    """Per batch: valid records that repeat a natural key the loaded table
    keeps from another record (a stored row, or an earlier or lower-seq
    record), and how many of them carry a different verdict.

    The feed re-delivers attempts, sometimes with a flipped verdict; first
    wins, so these records change nothing in the table. This audit counts
    them. Batches failing their column rules are included: their records are
    compared with what the table keeps."""
    k = keyed(valid)
    fresh = drop_stored(first_per_key(_passing_keyed(valid), normalized=True), table)
    kept = table.select(
        *NATURAL_KEY,
        F.col("is_correct").alias("_kept_verdict"),
        F.lit(None).cast("date").alias("_kept_bd"),
        F.lit(None).cast("bigint").alias("_kept_seq"),
    ).unionByName(
        fresh.select(
            *NATURAL_KEY,
            F.col("is_correct").alias("_kept_verdict"),
            F.col("batch_date").alias("_kept_bd"),
            F.col("seq").alias("_kept_seq"),
        )
    )
    rows = k.join(kept, NATURAL_KEY)
    repeat = ~(F.col("batch_date").eqNullSafe(F.col("_kept_bd")) & F.col("seq").eqNullSafe(F.col("_kept_seq")))
    changed = repeat & ~F.col("is_correct").eqNullSafe(F.col("_kept_verdict"))
    return rows.groupBy("batch_date").agg(
        F.count_if(repeat).alias("repeated_rows"),
        F.count_if(changed).alias("verdict_changed"),
    )


def load_counts(valid: DataFrame, received: DataFrame, table: DataFrame) -> DataFrame:
    """Per batch loaded in ascending order: received, valid, distinct keys,
    keys already held before the batch, failed, inserted.

    A key is already held by a batch when the table holds it or an earlier
    passing batch inserted it."""
    checks = check_constraints(valid).select("batch_date", (~F.col("passes")).alias("failed"))
    keyed = valid.withColumn("user_id", normalize_user_id(F.col("user_id")))
    pairs = keyed.groupBy("batch_date", *NATURAL_KEY).agg(F.count(F.lit(1)).alias("_n"))
    pairs = pairs.join(F.broadcast(checks), "batch_date")
    first_pass = pairs.groupBy(*NATURAL_KEY).agg(F.min(F.when(~F.col("failed"), F.col("batch_date"))).alias("_first"))
    held = table.select(*NATURAL_KEY).withColumn("_stored", F.lit(True))
    pairs = pairs.join(first_pass, NATURAL_KEY).join(held, NATURAL_KEY, "left")
    already = F.coalesce(F.col("_stored"), F.lit(False)) | (F.col("_first") < F.col("batch_date"))
    per_batch = pairs.groupBy("batch_date").agg(
        F.sum("_n").alias("valid"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(already).alias("already_stored"),
        F.first("failed").alias("failed"),
    )
    got = received.groupBy("batch_date").agg(F.count(F.lit(1)).alias("received"))
    out = got.join(per_batch, "batch_date", "left")
    return out.select(
        "batch_date",
        "received",
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce("already_stored", F.lit(0)).cast("bigint").alias("already_stored"),
        F.coalesce("failed", F.lit(False)).alias("failed"),
        F.when(F.coalesce("failed", F.lit(False)), F.lit(0))
        .otherwise(F.coalesce("distinct_keys", F.lit(0)) - F.coalesce("already_stored", F.lit(0)))
        .cast("bigint")
        .alias("inserted"),
    )


@dataclass
class LoadResult:
    """What one load wrote: the id floor and the days it touched."""

    base_id: int
    days: list
    failed_batches: list


def clustered(df: DataFrame, partition: str) -> DataFrame:
    """Rows grouped by their output partition before a partitioned write.

    The ``rebalance`` hint hashes on the partition column and lets adaptive
    execution coalesce small groups and split big ones, so each folder gets
    few files while a hot day is still written by several tasks."""
    return df.hint("rebalance", partition)


def write_partitions(
    df: DataFrame, path: str, partition: str, fmt: str = "parquet", header: bool = False, days: Iterable[_dt.date] = ()
) -> None:
    """Write ``df`` by ``partition``, replacing the partitions it has rows for.

    ``days`` names partitions to replace in any case: without rows now, they
    become empty, so nothing of an earlier run is left there."""
    def save(rows: DataFrame) -> DataFrameWriter:
        return rows.write.mode("overwrite").format(fmt).option("header", header)

    writer = save(clustered(df, partition)).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).save(path)
    if days := set(days):
        filled = {r[0] for r in df.where(F.col(partition).isin(*days)).select(partition).distinct().collect()}
        none = df.sparkSession.createDataFrame([], df.drop(partition).schema)
        for day in days - filled:
            # Only a partition that an earlier run wrote has anything to replace.
            if path_exists(df.sparkSession, f"{path}/{partition}={day}"):
                save(none).save(f"{path}/{partition}={day}")


def held(ann: DataFrame) -> DataFrame:
    """Annotated records, validated once for all the steps of a load.

    Only rejected records are written with their payload, so only they keep it: the
    payloads of valid ones would take most of the room."""
    payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return ann.withColumn("payload", payload).persist(StorageLevel.MEMORY_AND_DISK)


def write_quarantine(ann: DataFrame, path: str, days: Iterable[_dt.date] = ()) -> None:
    """Write rejected records, replacing the partitions of the batches written
    and of ``days``."""
    write_partitions(rejected_rows(ann), path, "batch_date", days=days)


def write_report(report: DataFrame, path: str, fmt: str = "parquet", days: Iterable[_dt.date] = ()) -> None:
    """Write report rows under the fixed header, replacing each batch's rows
    and those of ``days``.

    The batch day is the partition directory; the file columns are exactly
    the header."""
    write_partitions(report.select("batch_date", *REPORT_HEADER), path, "batch_date", fmt, header=True, days=days)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report table; without any report yet it has no rows."""
    return spark.read.schema(REPORT).parquet(path)


def _id_log(table_path: str) -> str:
    # A folder starting with "_" is ignored by scans of the table itself.
    return f"{table_path}/_id_log"


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p)


def id_floor(spark: SparkSession, table_path: str) -> int:
    """The largest id the table may hold.

    Each append first logs the highest id it will assign, so this reads a
    one-row-per-load log instead of the table's id column; a table without
    a log (written by other means) is scanned once."""
    log = _id_log(table_path)
    if path_exists(spark, log):
        got = spark.read.parquet(log).agg(F.max("max_id")).first()[0]
        if got is not None:
            return int(got)
    return attempts_table(spark, table_path).agg(F.max("id")).first()[0] or 0


def _log_ids(spark: SparkSession, table_path: str, max_assigned: int) -> None:
    spark.createDataFrame([(int(max_assigned),)], "max_id bigint").write.mode("append").parquet(_id_log(table_path))


def append_first(
    spark: SparkSession,
    candidates: DataFrame,
    table_path: str,
    order: tuple[str, ...] = ("batch_date", "seq"),
    number: Callable[[DataFrame, Column], DataFrame] = assign_ids,
) -> tuple[int, list]:
    """Append the first row, in ``order``, of every key that the table does not hold.

    ``candidates`` are keyed rows of passing batches; ``number`` gives the new rows
    their ids. The table is read only for the days the candidates fall on, so
    partition pruning bounds the duplicate lookup by the batches' own span. The id
    floor is read once, before the append, so the appended rows can be found again as
    ``id > floor``. Returns that floor and the days."""
    # One value per calendar day the batches touch: bounded by the calendar.
    days = [r.dt for r in candidates.select(F.to_date("created_at").alias("dt")).distinct().collect()]
    base = id_floor(spark, table_path)
    if not days:
        return base, []
    existing = attempts_table(spark, table_path).where(F.col("dt").isin(days))
    fresh = drop_stored(first_per_key(candidates, normalized=True, order=order), existing)
    rows = number(fresh, F.lit(base).cast("bigint")).select(*TABLE_COLUMNS)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    top = rows.agg(F.max("id")).first()[0]
    if top is not None:
        # Logged before the append: a crash in between leaves a gap, never a reused id.
        _log_ids(spark, table_path, top)
        clustered(rows, "dt").write.mode("append").partitionBy("dt").parquet(table_path)
    rows.unpersist()
    return base, sorted(days)


def append_new(spark: SparkSession, valid: DataFrame, table_path: str) -> LoadResult:
    """Append the new attempts of the batches in ``valid`` to the table.

    The constraint counts are taken first (one row per batch); failing batches are
    left out."""
    k = keyed(valid).persist(StorageLevel.MEMORY_AND_DISK)
    checks = check_constraints(k).collect()
    failed = sorted(r.batch_date for r in checks if not r.passes)
    candidates = k.where(~F.col("batch_date").isin(failed)) if failed else k
    base, days = append_first(spark, candidates, table_path)
    k.unpersist()
    return LoadResult(base, days, failed)


def appended_rows(spark: SparkSession, table_path: str, result: LoadResult) -> DataFrame:
    """The rows a load appended, read back from the table."""
    table = attempts_table(spark, table_path)
    if not result.days:
        return table.limit(0)
    return table.where(F.col("dt").isin(result.days) & (F.col("id") > F.lit(result.base_id)))


def load_batches(
    spark: SparkSession,
    ann: DataFrame,
    table_path: str,
    quarantine_path: str | None = None,
) -> LoadResult:
    """Quarantine the rejected records and append the new attempts of every
    batch in ``ann`` (an annotated feed) as if loaded in ascending batch_date."""
    ann = held(ann)
    try:
        if quarantine_path is not None:
            write_quarantine(ann, quarantine_path)
        return append_new(spark, valid_rows(ann), table_path)
    finally:
        ann.unpersist()


def init_table(table: DataFrame, table_path: str) -> None:
    """Create a table at ``table_path`` holding the rows of ``table``."""
    clustered(table.select(*TABLE_COLUMNS), "dt").write.mode("errorifexists").partitionBy("dt").parquet(table_path)
    spark = table.sparkSession
    _log_ids(spark, table_path, attempts_table(spark, table_path).agg(F.max("id")).first()[0] or 0)
