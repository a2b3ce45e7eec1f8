"""attemptlake: a Spark-native load-and-report engine for students' exercise attempts.

Raw attempt records arrive as JSON text, one record per row, grouped in daily
batches. The library validates them with the rules a strict Python loader
applies, quarantines the failures with their first failing reason, loads new
attempts into a deduplicated table partitioned by day, and computes the daily
report and the dashboard metrics over that table.

Sub-packages:

* ``sources``    - reading the landed feed, API responses, the attempts table,
                   an HTTP data source and a JDBC sink.
* ``functions``  - column functions: JSON kinds, strict timestamps, Python
                   literal parsing, rate rounding.
* ``operators``  - DataFrame -> DataFrame steps: validation, deduplication,
                   constraints, reports, dashboard metrics.
* ``plans``      - jobs that write: batch load, backfill, daily run, refresh.
* ``streaming``  - Structured Streaming ingest with the table as the
                   duplicate memory.
"""

__version__ = "0.1.0"
