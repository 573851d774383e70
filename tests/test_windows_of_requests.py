"""Sliding windows of requests against a plain loop. The requests are made up."""

import datetime as dt
import random

from herdlens.operators import monitoring as M
from tests.helpers import T0

SCHEMA = "logged_at timestamp, status_code int, process_time_ms double"


def test_windows_equal_a_plain_loop(spark):
    r = random.Random(3)
    rows = [(T0 + dt.timedelta(seconds=r.choice([r.randrange(900), r.randrange(5_000)]), microseconds=r.randrange(2) * 999_999),
             r.choice([200, 200, 404, 500, 503, None]), r.choice([round(r.expovariate(0.01), 1), 50.0, 0.0])) for _ in range(1_500)]
    rows += [(T0 + dt.timedelta(days=1), 200, None), (None, 500, 1.0)]
    requests = spark.createDataFrame(rows, SCHEMA)
    rates = {r.window_start: r for r in M.request_rates(requests).collect()}
    series = {r.window_start: r for r in M.window_series(requests).collect()}
    seen = set()
    for i in range(-10, 86_400 // 30 + 1):
        start = T0 + dt.timedelta(seconds=30 * i)
        inside = [row for row in rows if row[0] and start <= row[0] < start + dt.timedelta(minutes=5)]
        if not inside:
            continue
        seen.add(start)
        errors = sum(row[1] in (500, 503) for row in inside)
        times = sorted(row[2] for row in inside if row[2] is not None)
        n = len(times)
        exact = times[min(int(n * 0.95), n - 1)] if times else None
        assert (series[start].requests, series[start].errors, series[start].p95) == (len(inside), errors, exact)
        assert (rates[start].requests, rates[start].errors, rates[start].error_ratio) == (len(inside), errors, errors / len(inside))
        if times:
            v = rates[start].p95_ms
            assert v in times and sum(t <= v for t in times) >= int(0.94 * n) and sum(t >= v for t in times) >= n - -(-96 * n // 100)
        else:
            assert rates[start].p95_ms is None
    assert seen == set(rates) == set(series)
