"""Column rules of the attempts table, checked per batch before any write.

A parquet table has no CHECK constraint, so each batch's valid rows are
counted against the rules first; a single violation fails the whole batch
and nothing of it is written, as a rolled-back insert would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attemptlake.operators.dedup import normalize_user_id
from attemptlake.schema import ATTEMPT_TYPES, USER_ID_MAX_LEN


def check_constraints(valid: DataFrame, batch: str = "batch_date") -> DataFrame:
    """Per batch with valid rows: violation counts per rule and ``passes``.

    ``batch`` names the column that tells batches apart."""
    norm = normalize_user_id(F.col("user_id"))
    out = valid.groupBy(batch).agg(
        F.count_if(F.length(norm) > USER_ID_MAX_LEN).alias("too_long_user_id"),
        F.count_if(F.col("user_id").isNull()).alias("null_user_id"),
        F.count_if(F.col("attempt_type").isNull()).alias("null_attempt_type"),
        F.count_if(F.col("created_at").isNull()).alias("null_created_at"),
        F.count_if(~F.col("attempt_type").isin(*ATTEMPT_TYPES)).alias("bad_attempt_type"),
    )
    counts = ["too_long_user_id", "null_user_id", "null_attempt_type", "null_created_at", "bad_attempt_type"]
    passes = F.lit(True)
    for c in counts:
        passes = passes & (F.col(c) == 0)
    return out.withColumn("passes", passes)


def passing_batches(valid: DataFrame) -> DataFrame:
    """batch_date of every batch whose valid rows break no rule (one row per day)."""
    return check_constraints(valid).where("passes").select("batch_date")
