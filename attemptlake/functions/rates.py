"""Rate arithmetic with the rounding the report uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even_2(x: Column) -> Column:
    """Round to two decimals the way NumPy does: scale by 100, round half to
    even, unscale. 1 of 32 (3.125) gives 3.12."""
    return F.rint(x * 100) / 100


def success_rate(successful: Column, submits: Column) -> Column:
    """successful * 100 / submits, to two decimals; 0.0 without submits."""
    x = successful.cast("double") * 100 / submits.cast("double")
    return F.when(submits > 0, round_half_even_2(x)).otherwise(F.lit(0.0))


def share_pct(part: Column, whole: Column) -> Column:
    """part * 100 / whole in double precision, not rounded."""
    return part.cast("double") * 100 / whole.cast("double")
