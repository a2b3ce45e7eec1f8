"""Reconcile what was sent, landed, reported and stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attemptlake.functions.json_kinds import with_parsed_json
from attemptlake.operators.constraints import passing_batches
from attemptlake.operators.dedup import keyed
from attemptlake.schema import NATURAL_KEY


def row_fates(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid feed rows with their ``fate`` in a load onto ``stored``.

    ``failed``: their batch broke a table rule. ``repeated``: the table or an earlier
    row of a good batch already had the natural key. ``inserted``: all others."""
    k = keyed(valid)
    # One row per batch day.
    good = F.broadcast(passing_batches(valid).withColumn("_good", F.lit(True)))
    held = stored.select(*NATURAL_KEY, F.lit(True).alias("_held"))
    rows = k.join(good, "batch_date", "left").join(held, NATURAL_KEY, "left")
    order = Window.partitionBy(*NATURAL_KEY).orderBy(F.col("_good").desc_nulls_last(), "batch_date", "seq")
    first = F.row_number().over(order) == 1
    fate = F.when(F.col("_good").isNull(), "failed").when(F.col("_held") | ~first, "repeated").otherwise("inserted")
    return rows.withColumn("fate", fate).drop("_good", "_held")


def report_reconciliation(valid: DataFrame, stored: DataFrame, table: DataFrame) -> DataFrame:
    """Per day, why the daily reports and the table show different totals.

    ``valid`` are the reported rows of all batches, ``stored`` the table before they were
    loaded and ``table`` the one after. ``in_table`` is counted there, on its own, so it
    checks the other columns: stored_before + reported - failed - repeated."""
    days = row_fates(valid, stored).groupBy(F.to_date("created_at").alias("dt")).agg(
        F.count(F.lit(1)).alias("reported"),
        F.count_if(F.col("fate") == "failed").alias("failed"),
        F.count_if(F.col("fate") == "repeated").alias("repeated"),
    )
    before = stored.groupBy("dt").agg(F.count(F.lit(1)).alias("stored_before"))
    after = table.groupBy("dt").agg(F.count(F.lit(1)).alias("in_table"))
    counts = ("reported", "failed", "repeated", "stored_before", "in_table")
    joined = days.join(before, "dt", "full").join(after, "dt", "full")
    return joined.select("dt", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def landing_lineage(elements: DataFrame, landed: DataFrame) -> DataFrame:
    """Per response, whether each of its records was landed once, unaltered, in its batch.

    ``elements`` are a response's records as ``decode_runs`` gives them. ``landed`` has
    ``request_id``, ``element_no``, ``batch_date`` and ``payload``. Payloads are compared
    as JSON values, by a digest of their canonical text: object keys in order, no
    spacing, escapes resolved. Equal landed rows are counted before they are joined, so a
    record landed over and over stays one row. Rows without ``request_id`` belong to no
    response and are counted on their own."""
    one = F.lit(1)
    sent = elements.select(
        "request_id", F.col("seq").alias("element_no"), F.col("batch_date").alias("_batch"),
        F.sha2(F.to_json("record"), 256).alias("_sent"), F.lit(True).alias("_known"),
    )
    totals = sent.groupBy("request_id").agg(F.count("element_no").alias("elements"))
    parsed = with_parsed_json(landed, "payload", "_record").select(
        "request_id", "element_no", "batch_date", F.sha2(F.to_json("_record"), 256).alias("_landed")
    )
    copies = parsed.groupBy("request_id", "element_no", "batch_date", "_landed").agg(F.count(one).alias("n"))
    of_request = copies.where(F.col("request_id").isNotNull())
    matched = of_request.join(sent.where(F.col("element_no").isNotNull()), ["request_id", "element_no"], "left")
    n, known = F.col("n"), F.col("_known").isNotNull()
    records = matched.groupBy("request_id", "element_no").agg(
        F.sum("n").alias("landed"),
        F.max(known.cast("int")).alias("found"),
        F.sum(F.when(known, n)).alias("own"),
        F.sum(F.when(known & ~F.col("_landed").eqNullSafe(F.col("_sent")), n)).alias("altered"),
        F.sum(F.when(known & ~F.col("batch_date").eqNullSafe(F.col("_batch")), n)).alias("misdated"),
    )
    sums = records.groupBy("request_id").agg(*[F.sum(c).alias(c) for c in ("landed", "found", "own", "altered", "misdated")])
    stray = copies.where(F.col("request_id").isNull()).groupBy("request_id").agg(F.sum("n").alias("landed"))
    both = totals.join(sums, "request_id", "full").unionByName(stray, allowMissingColumns=True)

    def count(column: str):
        return F.coalesce(column, F.lit(0)).cast("bigint")

    counted = both.select(
        "request_id", count("elements").alias("elements"), count("landed").alias("landed"),
        (count("elements") - count("found")).alias("lost"), (count("own") - count("found")).alias("repeated"),
        (count("landed") - count("own")).alias("unmatched"), count("altered").alias("altered"), count("misdated").alias("misdated"),
    )
    faults = F.col("lost") + F.col("repeated") + F.col("unmatched") + F.col("altered") + F.col("misdated")
    return counted.withColumn("complete", faults == 0)
