"""Strict parsing of attempt timestamps into zone-less values.

Accepted text, in full: four-digit year, '-', month (1-2 digits), '-', day
(1-2 digits), one or more white-space characters, hour, ':', minute, ':',
second (1-2 digits each), '.', 1 to 6 fraction digits. Digits are ASCII and
the date-time must exist; nothing may precede or follow. The fraction is
right-padded to microseconds. No time zone is involved at any step, so no
daylight-saving gap can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters Python counts as white space (str.isspace), as a Java class.
WHITESPACE = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
STRICT_TIMESTAMP = (
    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}" + WHITESPACE + r"+"
    r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}\z"
)


def with_strict_timestamp(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the TIMESTAMP_NTZ of an accepted text in column ``text``, else null."""
    accepted = F.col(text).rlike(STRICT_TIMESTAMP) & ~F.col(text).startswith("0000")
    # With one plain space between date and time, the cast reads every accepted text.
    plain = F.regexp_replace(text, WHITESPACE + "+", " ")
    return df.withColumn(out, F.when(accepted, plain.try_cast("timestamp_ntz")))
