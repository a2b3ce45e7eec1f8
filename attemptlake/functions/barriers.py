"""Plan barriers for multi-step column pipelines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Keep the optimizer from moving work across this point.

    Two rewrites would otherwise copy expensive expressions (a JSON parse, a
    regex scan, a Python call) and run them several times per row: merging
    adjacent projections inlines a computed column into every expression that
    reads it, and pushing a later filter (``reason IS NULL``) down substitutes
    the column's whole definition into the filter. A one-row ``explode`` over
    ``spark_partition_id()`` is a node neither rewrite crosses, because the
    generator is not deterministic; it copies no data and adds no shuffle.
    Filters on the raw input are applied before the first fence, so scan
    pushdown is unaffected.
    """
    return df.withColumn("_fence", F.explode(F.array(F.spark_partition_id()))).drop("_fence")
