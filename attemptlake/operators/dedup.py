"""Natural-key deduplication, the duplicate lookup against the table, and ids.

The natural key is (user_id, attempt_type, created_at). Within a load the
first row wins, by (batch_date, seq); a key the table already holds is
skipped and the stored row never changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attemptlake.functions.barriers import fence

from attemptlake.schema import ATTEMPT_COLUMNS, NATURAL_KEY, USER_ID_MAX_LEN


def normalize_user_id(user_id: Column) -> Column:
    """Trailing spaces beyond the 32nd character are cut, as a VARCHAR(32)
    column does on insert; every other character is kept."""
    head = F.substring(user_id, 1, USER_ID_MAX_LEN)
    tail = F.rtrim(F.substr(user_id, F.lit(USER_ID_MAX_LEN + 1)))
    return F.when(F.length(user_id) > USER_ID_MAX_LEN, F.concat(head, tail)).otherwise(user_id)


def _first(df: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    # row_number() == 1 is planned with a WindowGroupLimit that drops
    # non-first rows before the shuffle as well as after it.
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_first_wins(valid: DataFrame) -> DataFrame:
    """Per batch and natural key, the row with the lowest seq, user id normalized."""
    v = valid.withColumn("user_id", normalize_user_id(F.col("user_id")))
    return _first(v, ["batch_date", *NATURAL_KEY], ["seq"])


def keyed(valid: DataFrame) -> DataFrame:
    """Valid rows with normalized user ids, hash-partitioned by the natural key.

    This is the one shuffle a load needs over the raw rows: the first-row
    window and the duplicate lookup read this partitioning as it is, and the
    per-batch constraint counts read the same exchange (Spark reuses it), so
    the validation upstream runs once."""
    v = valid.withColumn("user_id", normalize_user_id(F.col("user_id")))
    # The fence stops joins from being pushed below the exchange, which would
    # make the two readers' plans differ and the exchange unshareable.
    return fence(v.repartition(*NATURAL_KEY))


def first_per_key(
    valid: DataFrame, normalized: bool = False, order: tuple[str, ...] = ("batch_date", "seq")
) -> DataFrame:
    """Per natural key over several batches, the row that comes first in ``order``."""
    v = valid if normalized else valid.withColumn("user_id", normalize_user_id(F.col("user_id")))
    return _first(v, NATURAL_KEY, list(order))


def stored_keys(table: DataFrame) -> DataFrame:
    """Natural keys held by the table."""
    return table.select(*NATURAL_KEY)


def drop_stored(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Rows whose natural key the table does not hold (adds ``dt``).

    The join is on the natural key alone, so rows already partitioned by it
    are not shuffled again; ``dt`` follows from ``created_at``. Callers prune
    the table to the days in question before passing it."""
    out = rows.join(stored_keys(table), NATURAL_KEY, "left_anti")
    return out.withColumn("dt", F.to_date("created_at"))


def new_attempts(valid: DataFrame, table: DataFrame) -> DataFrame:
    """First row of every natural key in ``valid`` that the table does not hold."""
    first = first_per_key(keyed(valid), normalized=True)
    return drop_stored(first, table).select("batch_date", "seq", *ATTEMPT_COLUMNS)


def max_id(table: DataFrame) -> Column:
    """Largest id in the table as a scalar subquery (0 for an empty table)."""
    return F.coalesce(table.select(F.max("id")).scalar(), F.lit(0).cast("bigint"))


def assign_ids(rows: DataFrame, base: Column) -> DataFrame:
    """Give rows ids above ``base`` that increase in (batch_date, seq) order.

    id = base + (seq span of all earlier batches) + (seq - first seq of the
    batch) + 1. Only one row per batch day is aggregated and windowed, so no
    task ever sorts all rows; gaps are allowed and occur where seq has gaps.
    """
    spans = rows.groupBy("batch_date").agg(F.min("seq").alias("_lo"), F.max("seq").alias("_hi"))
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_off", F.coalesce(F.sum(F.col("_hi") - F.col("_lo") + 1).over(earlier), F.lit(0)))
    # spans holds one row per batch day, so broadcasting it is bounded.
    out = rows.join(F.broadcast(spans), "batch_date")
    ident = base + F.col("_off") + F.col("seq") - F.col("_lo") + 1
    return out.withColumn("id", ident.cast("bigint")).drop("_lo", "_hi", "_off")


def assign_run_ids(rows: DataFrame, base: Column) -> DataFrame:
    """Give rows ids above ``base`` that increase by run, then ``seq``.

    Runs are ordered by ``requested_at``, then ``request_id``. There may be very many
    of them, so their offsets are summed within each day of requests, and only the
    days' totals in one task: one row per calendar day."""
    day = F.coalesce(F.to_date("requested_at"), F.lit("0001-01-01").cast("date")).alias("_day")
    spans = rows.groupBy("requested_at", "request_id", day).agg(
        F.min("seq").alias("_lo"), (F.max("seq") - F.min("seq") + 1).alias("_width")
    )
    before = (Window.unboundedPreceding, -1)
    in_day = Window.partitionBy("_day").orderBy("requested_at", "request_id").rowsBetween(*before)
    days = spans.groupBy("_day").agg(F.sum("_width").alias("_total"))
    days = days.select("_day", F.coalesce(F.sum("_total").over(Window.orderBy("_day").rowsBetween(*before)), F.lit(0)).alias("_days"))
    spans = spans.withColumn("_runs", F.coalesce(F.sum("_width").over(in_day), F.lit(0))).join(F.broadcast(days), "_day")
    out = rows.join(spans.select("request_id", "_lo", "_runs", "_days"), "request_id")
    ident = base + F.col("_days") + F.col("_runs") + F.col("seq") - F.col("_lo") + 1
    return out.withColumn("id", ident.cast("bigint")).drop("_lo", "_runs", "_days")
