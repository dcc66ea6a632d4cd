"""Approximate aggregates within their bounds; learned jobs beat their baselines."""

import math
from airgrid.operators.reports import ALL_READINGS_SQL
from airgrid.plans import reports as P
from oracle import duck_connection


def test_active_sensor_estimates_within_five_percent(spark, odd_dir):
    con = duck_connection(odd_dir)
    exact = {(t, d): n for t, d, n in con.execute(
        f"SELECT Type, reading_date, count(DISTINCT LOCAL) FROM ({ALL_READINGS_SQL}) r GROUP BY 1, 2").fetchall()}
    got = {(r.Type, r.reading_date): r.active_sensors for r in P.approx_daily_active_sensors(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_percentiles_are_readings_of_the_right_rank(spark, odd_dir):
    con = duck_connection(odd_dir)
    values = {}
    for t, p, y, m, v in con.execute(f"SELECT Type, PARAMETRO, YEAR, MONTH, VALOR FROM ({ALL_READINGS_SQL}) r").fetchall():
        values.setdefault((t, p, y, m), []).append(v)
    rows = P.approx_value_percentiles(spark, odd_dir).collect()
    assert len(rows) == len(values)
    for r in rows:
        xs = sorted(values[(r.Type, r.PARAMETRO, r.year, r.month)])
        n = len(xs)
        for q, v in [(0.5, r.p50), (0.95, r.p95), (0.99, r.p99)]:
            lo, hi = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
            assert any(lo <= i + 1 <= hi for i, x in enumerate(xs) if x == v)
