"""What the attempts tell about learning: hard blocks, trial runs, staying students.

All metrics read the loaded attempts table. A single student can hold a tenth of all
attempts, so rows are first summed up in groups that a student is spread over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pct(part: Column, whole: Column) -> Column:
    """Unrounded percentage; null when there is no whole."""
    return F.try_divide(part * 100.0, whole)


def block_difficulty(attempts: DataFrame) -> DataFrame:
    """Per course block (service URL): who tries it, who solves it, after how many submits.

    Submits count, graded or not. ``avg_submits_to_solve`` is the mean, over students
    who solved the block, of their submits up to the first correct one.

    A student's submits to a block are counted day by day: how many there were, and how
    many up to the day's first correct one. Those days, one row each, then tell the
    number up to the first correct submit of all."""
    submits = attempts.where((F.col("attempt_type") == "submit") & F.col("lis_outcome_service_url").isNotNull())
    day = Window.partitionBy("lis_outcome_service_url", "user_id", "dt")
    solved_at = F.min(F.when(F.col("is_correct"), F.col("created_at"))).over(day)
    days = submits.withColumn("_solved", solved_at).groupBy("lis_outcome_service_url", "user_id", "dt").agg(
        F.count(F.lit(1)).alias("submits"),
        F.count("is_correct").alias("graded"),
        F.count_if("is_correct").alias("correct"),
        F.count_if(F.col("created_at") <= F.col("_solved")).alias("needed"),
    )
    # At most one element for each calendar day.
    first = F.min(F.when(F.col("correct") > 0, F.col("dt"))).alias("first")
    students = days.groupBy("lis_outcome_service_url", "user_id").agg(
        *[F.sum(c).alias(c) for c in ("submits", "graded", "correct")], first,
        F.collect_list(F.struct("dt", "submits", "needed")).alias("days"),
    )
    needed = F.aggregate("days", F.lit(0).cast("bigint"), lambda total, d: total + F.when(
        d["dt"] < F.col("first"), d["submits"]).when(d["dt"] == F.col("first"), d["needed"]).otherwise(0))
    return students.withColumn("needed", F.when(F.col("first").isNotNull(), needed)).groupBy("lis_outcome_service_url").agg(
        F.count(F.lit(1)).alias("student_cnt"),
        F.sum("submits").alias("submit_cnt"),
        F.sum("graded").alias("graded_cnt"),
        F.sum("correct").alias("correct_cnt"),
        _pct(F.sum("correct"), F.sum("graded")).alias("correct_pct"),
        F.count("first").alias("solved_cnt"),
        F.avg("needed").alias("avg_submits_to_solve"),
    )


def trial_run_effect(attempts: DataFrame) -> DataFrame:
    """How first submits fare with and without an earlier trial run.

    A task is a student's course block (``lis_result_sourcedid``). Its first submit and
    first run are minima, so tasks are put together without sorting their attempts."""
    is_submit = F.col("attempt_type") == "submit"
    tasks = attempts.where(F.col("lis_result_sourcedid").isNotNull()).groupBy("user_id", "lis_result_sourcedid").agg(
        F.min(F.when(is_submit, F.struct("created_at", "is_correct"))).alias("submit"),
        F.min(F.when(~is_submit, F.col("created_at"))).alias("run"),
    ).where(F.col("submit").isNotNull())
    ran_first = F.coalesce(F.col("run") < F.col("submit.created_at"), F.lit(False))
    return tasks.groupBy(ran_first.alias("ran_first")).agg(
        F.count(F.lit(1)).alias("task_cnt"),
        F.count("submit.is_correct").alias("graded_cnt"),
        F.count_if("submit.is_correct").alias("correct_cnt"),
        _pct(F.count_if("submit.is_correct"), F.count("submit.is_correct")).alias("correct_pct"),
    )


def weekly_retention(attempts: DataFrame) -> DataFrame:
    """Per starting week, how many of its students are active in each later week.

    A student's weeks are a set of at most one element for each calendar week."""
    weeks = attempts.groupBy("user_id").agg(F.collect_set(F.trunc("dt", "week")).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    week_no = (F.date_diff("week", "cohort_week") / 7).cast("int")
    counts = active.groupBy("cohort_week", week_no.alias("week_no")).agg(F.count(F.lit(1)).alias("active_cnt"))
    # Everyone is active in their first week.
    size = F.first("active_cnt").over(Window.partitionBy("cohort_week").orderBy("week_no"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_week", "week_no", "cohort_size", "active_cnt", _pct(F.col("active_cnt"), F.col("cohort_size")).alias("retention_pct")
    )


def course_completion(attempts: DataFrame) -> DataFrame:
    """Per course, how many students solved none of its blocks, one, two, up to all.

    The course is named in the service URL, after ``/courses/``."""
    course = F.regexp_extract("lis_outcome_service_url", "^(?s:.*?)/courses/([^/]*)/", 1)
    blocks = attempts.withColumn("course", course).where(F.col("course") != "").groupBy(
        "course", "user_id", "lis_outcome_service_url"
    ).agg(F.max(F.coalesce((F.col("attempt_type") == "submit") & F.col("is_correct"), F.lit(False))).alias("solved"))
    sizes = blocks.select("course", "lis_outcome_service_url").distinct().groupBy("course").agg(F.count(F.lit(1)).alias("block_cnt"))
    students = blocks.groupBy("course", "user_id").agg(F.count_if("solved").alias("solved_cnt"))
    counts = students.groupBy("course", "solved_cnt").agg(F.count(F.lit(1)).alias("student_cnt"))
    # One row for each number of blocks solved.
    at_least = Window.partitionBy("course").orderBy(F.desc("solved_cnt"))
    everyone = F.sum("student_cnt").over(Window.partitionBy("course"))
    reached = counts.withColumn("reached_cnt", F.sum("student_cnt").over(at_least)).withColumn("_all", everyone)
    return reached.join(sizes, "course").select(
        "course", "solved_cnt", "block_cnt", "student_cnt", "reached_cnt", _pct(F.col("reached_cnt"), F.col("_all")).alias("reached_pct")
    )
