"""Learning metrics against brute-force Python over the same attempts table."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from attemptlake import jobs
from attemptlake.operators import learning as LN
from attemptlake.plans import activity as A
from attemptlake.plans.load import init_table
from attemptlake.schema import ATTEMPTS


@pytest.fixture(scope="module")
def table(spark, data_dir):
    df = jobs.attempts(spark, f"{data_dir}/odd")
    return df, df.collect()


def attempt(i, user, kind, minute, verdict=None, url="https://a.example/courses/c1/x", block="b", day=1):
    # Made-up attempts.
    at = dt.datetime(2024, 1, day, 10, minute)
    return i, user, None, block, url, verdict, kind, at, at.date()


def test_block_difficulty(table):
    df, rows = table
    own = defaultdict(list)
    for r in rows:
        if r.attempt_type == "submit" and r.lis_outcome_service_url is not None:
            own[r.lis_outcome_service_url, r.user_id].append((r.created_at, r.is_correct))
    want = defaultdict(lambda: [0, 0, 0, 0, []])
    for (url, _), tries in own.items():
        tries.sort(key=lambda t: t[0])
        verdicts = [v for _, v in tries]
        w = want[url]
        w[0], w[1], w[2], w[3] = w[0] + 1, w[1] + len(tries), w[2] + sum(v is not None for v in verdicts), w[3] + verdicts.count(True)
        if True in verdicts:
            w[4].append(verdicts.index(True) + 1)
    found = {r.lis_outcome_service_url: r for r in LN.block_difficulty(df).collect()}
    assert set(found) == set(want)
    for url, (students, submits, graded, correct, needed) in want.items():
        r = found[url]
        assert (r.student_cnt, r.submit_cnt, r.graded_cnt, r.correct_cnt, r.solved_cnt) == (students, submits, graded, correct, len(needed))
        assert r.correct_pct == (correct * 100 / graded if graded else None)
        assert (r.avg_submits_to_solve is None) == (not needed)
        assert not needed or math.isclose(r.avg_submits_to_solve, sum(needed) / len(needed))


def test_submits_to_solve_span_days_and_count_ungraded(spark):
    rows = [attempt(1, "a", "submit", 1), attempt(2, "a", "submit", 2, False), attempt(3, "a", "submit", 3, True, day=2),
            attempt(4, "a", "submit", 4, True, day=2), attempt(5, "a", "submit", 5, False, day=3), attempt(6, "a", "run", 0, True),
            attempt(7, "b", "submit", 1), attempt(8, "c", "submit", 1, url="u2")]
    found = {r.lis_outcome_service_url[-2:]: r for r in LN.block_difficulty(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert tuple(found["/x"])[1:] == (2, 6, 4, 2, 50.0, 1, 3.0)
    assert tuple(found["u2"])[1:] == (1, 1, 0, 0, None, 0, None)


def test_trial_run_effect(table):
    df, rows = table
    tasks = defaultdict(lambda: ([], []))
    for r in rows:
        if r.lis_result_sourcedid is not None:
            tasks[r.user_id, r.lis_result_sourcedid][r.attempt_type == "submit"].append((r.created_at, r.is_correct))
    want = Counter()
    for runs, submits in tasks.values():
        if submits:
            at, verdict = min(submits, key=lambda t: t[0])
            ran = any(t < at for t, _ in runs)
            want += Counter({(ran, "n"): 1, (ran, "graded"): verdict is not None, (ran, "correct"): verdict is True})
    found = {r.ran_first: r for r in LN.trial_run_effect(df).collect()}
    assert set(found) == {True, False}
    for ran, r in found.items():
        assert (r.task_cnt, r.graded_cnt, r.correct_cnt) == (want[ran, "n"], want[ran, "graded"], want[ran, "correct"])
        assert math.isclose(r.correct_pct, r.correct_cnt * 100 / r.graded_cnt)


def test_later_runs_do_not_count(spark):
    rows = [attempt(1, "a", "submit", 5, True), attempt(2, "a", "run", 6), attempt(3, "b", "run", 4), attempt(4, "b", "submit", 5)]
    found = {tuple(r) for r in LN.trial_run_effect(spark.createDataFrame(rows, ATTEMPTS)).collect()}
    assert found == {(False, 1, 1, 1, 100.0), (True, 1, 0, 0, None)}


def test_weekly_retention(table):
    df, rows = table
    weeks = defaultdict(set)
    for r in rows:
        weeks[r.user_id].add(r.dt - dt.timedelta(days=r.dt.weekday()))
    active, size = Counter(), Counter(min(w) for w in weeks.values())
    for w in weeks.values():
        active.update((min(w), (x - min(w)).days // 7) for x in w)
    found = LN.weekly_retention(df).collect()
    assert {(r.cohort_week, r.week_no): r.active_cnt for r in found} == active
    assert all(r.cohort_size == size[r.cohort_week] and math.isclose(r.retention_pct, r.active_cnt * 100 / r.cohort_size) for r in found)
    first = [r for r in found if r.week_no == 0]
    assert all(r.active_cnt == r.cohort_size for r in first) and sum(r.cohort_size for r in first) == len(weeks)


def test_course_completion(table):
    df, rows = table
    blocks, solved = defaultdict(set), defaultdict(set)
    for r in rows:
        course = (r.lis_outcome_service_url or "").partition("/courses/")[2]
        if "/" in course and (name := course.split("/")[0]):
            blocks[name].add(r.lis_outcome_service_url)
            solved[name, r.user_id] |= {r.lis_outcome_service_url} if r.attempt_type == "submit" and r.is_correct else set()
    want = {}
    for name, own in blocks.items():
        numbers = [len(s) for (c, _), s in solved.items() if c == name]
        for n in set(numbers):
            reached = sum(x >= n for x in numbers)
            want[name, n] = (len(own), numbers.count(n), reached, reached * 100 / len(numbers))
    assert {(r.course, r.solved_cnt): tuple(r)[2:] for r in LN.course_completion(df).collect()} == want


def test_summaries_answer_for_spans_and_are_renewed_by_day(spark, table, scratch):
    df, rows = table
    users = defaultdict(set)
    for r in rows:
        users[r.dt].add(r.user_id)

    def check(found):
        assert {r.dt for r in found} == set(users)
        for r in found:
            for n, estimate in ((7, r.users_7d), (30, r.users_30d)):
                exact = len(set().union(*(users.get(r.dt - dt.timedelta(days=k), ()) for k in range(n))))
                assert abs(estimate - exact) <= (0.05 * exact if exact >= 20 else 0)

    days = sorted(users)
    source = f"{scratch}/attempts"
    init_table(df.where(df.dt.isin(days[::2])), source)
    A.refresh_summaries(spark, source, f"{scratch}/summaries")
    df.where(df.dt.isin(days[1::2])).write.mode("append").partitionBy("dt").parquet(source)
    A.refresh_summaries(spark, source, f"{scratch}/summaries", days[1::2])
    stored = A.read_summaries(spark, f"{scratch}/summaries")
    check(A.rolling_active_users(stored).collect())
    assert stored.count() == len(days)
