import datetime as dt
import math
import random

import numpy as np
import pytest

from herdlens import schemas
from herdlens.operators import monitoring as M
from herdlens.operators import scoring as SC
from tests.helpers import T0, table


def test_latency_percentiles_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        m = "GET" if i % 3 else "POST"
        v = round(rnd.lognormvariate(3, 1), 3) if i % 50 else 0.0
        rows.append(dict(request_id=str(i), logged_at=T0, method=m, path="/", status_code=200, process_time_ms=v))
    rows.append(dict(request_id="x", logged_at=T0, method="PUT", path="/", status_code=200, process_time_ms=5.0))
    df = table(spark, schemas.API_REQUESTS, rows)
    got = {r["method"]: r for r in M.latency_stats(df).collect()}
    for m in ("GET", "POST", "PUT"):
        vals = sorted(r["process_time_ms"] for r in rows if r["method"] == m)
        n = len(vals)
        for p, c in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            assert got[m][c] == vals[min(math.floor(n * p), n - 1)]
        assert got[m]["n"] == n


def test_sustained_breach_needs_ten_starts(spark):
    rows = []
    for i in range(40):
        code = 500 if 10 <= i < 22 else 200
        rows.append(dict(request_id=str(i), logged_at=T0 + dt.timedelta(seconds=30 * i), method="GET", path="/",
                         status_code=code, process_time_ms=10.0))
    series = M.window_series(table(spark, schemas.API_REQUESTS, rows))
    out = M.sustained_breaches(series, {"error_ratio": ("error_ratio", 0.05), "p95_latency": ("p95", 500.0)}).collect()
    assert len(out) == 1 and out[0]["metric"] == "error_ratio" and out[0]["windows"] >= 10


def test_score_batch_matches_numpy_and_skips_bad_rows(spark):
    rnd = np.random.default_rng(3)
    vecs = [rnd.normal(size=64).astype(np.float32).tolist() for _ in range(20)]
    rows = [dict(vec_id=i, embedding=v) for i, v in enumerate(vecs)]
    rows += [dict(vec_id=100, embedding=None), dict(vec_id=101, embedding=[1.0] * 63),
             dict(vec_id=102, embedding=[float("nan")] + [0.0] * 63), dict(vec_id=5, embedding=vecs[5])]
    model = SC.cosine_model()
    w = np.array(model.weights)
    got = {(r["vec_id"], r["predicted_class"], round(r["confidence"], 9))
           for r in SC.score_batch(table(spark, schemas.EMBEDDINGS, rows), model, keep=["vec_id"]).collect()}
    want = set()
    for i, v in list(enumerate(vecs)) + [(5, vecs[5])]:
        lg = w @ np.array(v, dtype=np.float64)
        p = np.exp(lg - lg.max())
        p /= p.sum()
        want.add((i, int(np.argmax(lg)), round(float(p.max()), 9)))
    assert got == want


def test_score_unseen_reuses_results(spark):
    v = [0.5] * 64
    rows = [dict(vec_id=3, embedding=v), dict(vec_id=1, embedding=v), dict(vec_id=2, embedding=[0.1] * 64)]
    out, fresh = SC.score_unseen(table(spark, schemas.EMBEDDINGS, rows), SC.cosine_model())
    hits = {r["vec_id"]: r["cache_hit"] for r in out.collect()}
    assert hits == {1: False, 2: False, 3: True} and fresh.count() == 2
    again, fresh2 = SC.score_unseen(table(spark, schemas.EMBEDDINGS, rows), SC.cosine_model(), store=fresh)
    assert all(r["cache_hit"] for r in again.collect()) and fresh2.count() == 0
    report = SC.cache_report(out).first()
    assert report["hits"] == 1 and report["misses"] == 2
