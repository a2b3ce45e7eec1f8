"""Dashboard metrics against brute-force Python over the same attempts table."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from attemptlake import jobs
from attemptlake.operators import dashboard as D
from attemptlake.plans import activity as A
from attemptlake.schema import VERDICT_FALSE_LABEL, VERDICT_TRUE_LABEL


@pytest.fixture(scope="module")
def table(spark, data_dir):
    df = jobs.attempts(spark, f"{data_dir}/odd").cache()
    rows = df.collect()
    return df, rows


def per_day(rows):
    users, count = defaultdict(set), Counter()
    for r in rows:
        users[r.dt].add(r.user_id)
        count[r.dt] += 1
    return {d: (len(users[d]), count[d]) for d in count}


def test_dau_and_attempts(table):
    df, rows = table
    want = per_day(rows)
    dau = D.dau(df).collect()
    assert [r.dt for r in dau] == sorted(want)
    assert {r.dt: r.dau for r in dau} == {d: v[0] for d, v in want.items()}
    cnt = D.attempts_count(df).collect()
    assert {r.dt: r.attempt_cnt for r in cnt} == {d: v[1] for d, v in want.items()}
    dva = D.dau_vs_attempts(df).collect()
    assert [r.dau for r in dva] == sorted(r.dau for r in dva)
    assert {r.dt: (r.dau, r.attempt_cnt) for r in dva} == want


def test_types_and_verdicts(table):
    df, rows = table
    types = Counter(r.attempt_type for r in rows)
    got = D.attempt_type_distribution(df).collect()
    assert {r.attempt_type: r.attempt_type_cnt for r in got} == dict(types)
    assert [r.attempt_type_cnt for r in got] == sorted(types.values(), reverse=True)
    verdicts = Counter(VERDICT_TRUE_LABEL if r.is_correct else VERDICT_FALSE_LABEL
                       for r in rows if r.is_correct is not None)
    got = D.success_rate(df).collect()
    assert {r.is_success: r.success_cnt for r in got} == dict(verdicts)
    shares = D.verdict_share(df).collect()
    assert math.isclose(sum(r.share_pct for r in shares), 100.0)
    tshare = {r.attempt_type: r.share_pct for r in D.type_share(df).collect()}
    for t, c in types.items():
        assert math.isclose(tshare[t], c * 100 / len(rows))


def test_weekday_profile(table):
    df, rows = table
    want = defaultdict(list)
    for d, (u, c) in per_day(rows).items():
        want[d.isoweekday()].append((u, c))
    got = {r.weekday: r for r in D.weekday_profile(df).collect()}
    assert set(got) == set(want)
    for wd, vals in want.items():
        assert got[wd].n_days == len(vals)
        assert math.isclose(got[wd].avg_dau, np.mean([v[0] for v in vals]))
        assert math.isclose(got[wd].avg_attempts, np.mean([v[1] for v in vals]))


def test_correlation_and_regression(table):
    df, rows = table
    pairs = list(per_day(rows).values())
    x = np.array([p[0] for p in pairs], float)
    y = np.array([p[1] for p in pairs], float)
    r = D.dau_attempts_correlation(df).first()
    assert r.n_days == len(pairs) and math.isclose(r.pearson_r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)
    g = D.dau_attempts_regression(df).first()
    slope, intercept = np.polyfit(x, y, 1)
    resid = y - (intercept + slope * x)
    r2 = 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean()))
    assert math.isclose(g.slope, slope, rel_tol=1e-9) and math.isclose(g.intercept, intercept, rel_tol=1e-7)
    assert math.isclose(g.r2, r2, rel_tol=1e-9)


def test_degenerate_statistics(spark):
    one = spark.createDataFrame([(dt.date(2024, 1, 1), "u", "run", None)], "dt date, user_id string, attempt_type string, is_correct boolean")
    r = D.dau_attempts_correlation(one).first()
    assert r.n_days == 1 and r.pearson_r is None
    g = D.dau_attempts_regression(one).first()
    assert g.slope is None and g.intercept is None and g.r2 is None


def test_approx_within_bound(table):
    df, rows = table
    summaries = A.daily_summaries(df)
    want = per_day(rows)
    for r in A.approx_dau(summaries).collect():
        assert abs(r.dau_approx - want[r.dt][0]) <= 0.05 * want[r.dt][0]
    tot = A.approx_total_users(summaries).first()
    exact = len({r.user_id for r in rows})
    assert abs(tot.users_approx - exact) <= 0.05 * exact and tot.attempt_cnt == len(rows)


def test_date_filter_bounds(table):
    df, rows = table
    lo, hi = dt.date(2025, 10, 1), dt.date(2025, 10, 31)
    assert D.date_filter(df).count() == len(rows)
    assert D.date_filter(df, lo, hi).count() == sum(1 for r in rows if lo <= r.dt <= hi)
    assert D.date_filter(df, start=lo).count() == sum(1 for r in rows if r.dt >= lo)


def test_hot_students(table):
    df, rows = table
    per_user, per_day_total = Counter(), Counter()
    for r in rows:
        per_user[(r.dt, r.user_id)] += 1
        per_day_total[r.dt] += 1
    want = {k: c for k, c in per_user.items() if c * 100 / per_day_total[k[0]] >= 5.0}
    got = D.hot_students(df).collect()
    assert {(r.dt, r.user_id): r.attempt_cnt for r in got} == want
    hottest = Counter()
    for (d, u), c in per_user.items():
        hottest[u] += c
    top_user = hottest.most_common(1)[0][0]
    assert any(r.user_id == top_user for r in got)
