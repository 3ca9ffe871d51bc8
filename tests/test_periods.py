import datetime as dt

import pytest

from pulsefold.operators import periods as P
from pulsefold.operators.daily import DAILY_METRICS

SCHEMA = "time_range string, user_id bigint, date date, " + ", ".join(
    f"{m} {'bigint' if m == 'steps' else 'double'}" for m in DAILY_METRICS)


def daily(spark, series: dict[str, list]):
    n = max(len(v) for v in series.values())
    rows = []
    for i in range(n):
        vals = [series.get(m, [None] * n)[i] if m in series else None for m in DAILY_METRICS]
        vals = [int(v) if (m == "steps" and v is not None) else v for m, v in zip(DAILY_METRICS, vals)]
        rows.append(("week", 1, dt.date(2025, 6, 1) + dt.timedelta(days=2 * i), *vals))
    return spark.createDataFrame(rows, SCHEMA)


def stats_of(spark, series):
    d = daily(spark, series)
    return d, {r.metric: r for r in P.metric_stats(d, ["time_range"]).collect()}


def test_trend_example(spark):
    _, s = stats_of(spark, {"resting_hr": [60.0, 62.0, 61.0, 65.0, 67.0]})
    r = s["resting_hr"]
    assert r.slope == pytest.approx(1.7)
    assert r.r_squared == pytest.approx(0.85)
    assert r.p_value == pytest.approx(0.02586, abs=1e-5)
    assert r.significant
    assert r.pct_change == pytest.approx(11.6666667)


def test_constant_and_perfect_fit(spark):
    _, s = stats_of(spark, {"avg_hr": [5.0, 5.0, 5.0], "avg_stress": [0.0, 1.0, 2.0]})
    c = s["avg_hr"]
    assert (c.slope, c.r_squared, c.p_value, c.pct_change) == (0.0, 0.0, 1.0, 0.0)
    p = s["avg_stress"]
    assert p.slope == pytest.approx(1.0) and p.r_squared == pytest.approx(1.0)
    assert p.p_value == pytest.approx(0.0, abs=1e-12) and p.pct_change is None


def test_two_values_no_trend(spark):
    _, s = stats_of(spark, {"avg_hr": [5.0, 7.0]})
    assert s["avg_hr"].slope is None and s["avg_hr"].pct_change is None


def test_p_value_matches_t_distribution(spark):
    # Brute-force reference: numerical integration of the t density.
    import math

    ys = [3.0, 1.0, 4.0, 1.0, 5.0, 9.0, 2.0, 6.0, 5.0, 3.0, 5.0]
    _, s = stats_of(spark, {"avg_hr": ys})
    r = s["avg_hr"]
    n = len(ys)
    v = n - 2
    t = math.sqrt(r.r_squared) * math.sqrt(v / (1 - r.r_squared))
    c = math.gamma((v + 1) / 2) / (math.sqrt(v * math.pi) * math.gamma(v / 2))
    steps = 200000
    hi = 200.0
    h = (hi - t) / steps
    tail = sum(c * (1 + ((t + (k + 0.5) * h) ** 2) / v) ** (-(v + 1) / 2) for k in range(steps)) * h
    assert r.p_value == pytest.approx(2 * tail, abs=1e-6)


def test_correlation_matrix_and_important(spark):
    d, s = stats_of(spark, {"avg_hr": [1.0, 2.0, 3.0, 10.0, None], "avg_stress": [2.0, 4.0, 7.0, None, 50.0]})
    stats = P.metric_stats(d, ["time_range"])
    m = {(r.metric1, r.metric2): r.correlation for r in P.correlation_matrix(d, stats, ["time_range"]).collect()}
    assert m[("avg_hr", "avg_stress")] == pytest.approx(0.99340, abs=1e-5)
    assert m[("avg_stress", "avg_hr")] == m[("avg_hr", "avg_stress")]
    assert m[("avg_hr", "avg_hr")] == 1.0
    imp = P.important_correlations(P.correlation_matrix(d, stats, ["time_range"]), ["time_range"]).collect()
    assert [(r.metric1, r.metric2, r.strength) for r in imp] == [("avg_hr", "avg_stress", "strong")]


def test_constant_series_correlations_null(spark):
    d, _ = stats_of(spark, {"avg_hr": [5.0, 5.0, 5.0], "avg_stress": [1.0, 2.0, 4.0]})
    stats = P.metric_stats(d, ["time_range"])
    m = {(r.metric1, r.metric2): r.correlation for r in P.correlation_matrix(d, stats, ["time_range"]).collect()}
    assert m[("avg_hr", "avg_hr")] is None and m[("avg_hr", "avg_stress")] is None
