"""Laws the jobs promise, checked on the small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from herdlens.operators import rollups as R
from herdlens.operators import tables as U
from herdlens.plans import upkeep
from herdlens.session import scratch_path
from herdlens.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_refresh_equals_rebuild_and_is_idempotent(spark, small_dir):
    tel = read_table(spark, small_dir, "telemetry")
    stored = R.rollup_hourly(tel.filter(F.col("timestamp") < F.lit("2024-03-15").cast("timestamp")))
    since, until = dt.datetime(2024, 3, 10), dt.datetime(2024, 3, 20, 12, 30)
    once = R.refresh_rollup(stored, tel, since, until)
    twice = R.refresh_rollup(once, tel, since, until)
    assert _rows(once) == _rows(twice)
    lo, hi = R.widen_to_hours(since, until)
    inside = F.col("bucket").between(F.lit(lo).cast("timestamp"), F.lit(hi - dt.timedelta(microseconds=1)).cast("timestamp"))
    assert _rows(once.filter(inside)) == _rows(R.rollup_hourly(tel).filter(inside))


def test_hourly_counts_sum_to_daily(spark, small_dir):
    tel = read_table(spark, small_dir, "telemetry")
    h = R.rollup_hourly(tel).groupBy("entity_id", F.date_trunc("day", "bucket").alias("bucket")) \
        .agg(F.sum("reading_count").alias("n"))
    d = R.rollup_daily(tel).select("entity_id", "bucket", F.col("reading_count").alias("n"))
    assert _rows(h) == _rows(d)


def test_export_round_trip(spark, small_dir):
    alerts = read_table(spark, small_dir, "health_alerts")
    for fmt in ("json", "csv"):
        folder = scratch_path(spark, f"export-{fmt}")
        n = U.export_range(alerts, dt.date(2024, 3, 11), dt.date(2024, 3, 17), fmt, folder)
        lo, hi = dt.datetime(2024, 3, 11), dt.datetime(2024, 3, 18)
        want = alerts.filter((F.col("alert_timestamp") >= lo) & (F.col("alert_timestamp") < hi))
        assert n == want.count()
        if fmt == "json":
            back = spark.read.schema(alerts.schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
            assert _rows(back) == _rows(want)


def test_retention_second_run_drops_nothing(spark, small_dir):
    tel = read_table(spark, small_dir, "telemetry")
    as_of = dt.datetime(2024, 4, 1)
    kept, report = U.apply_retention(tel, as_of)
    r = report.first()
    assert r["kept_rows"] + r["dropped_rows"] == tel.count()
    _, again = U.apply_retention(kept, as_of)
    assert again.first()["dropped_rows"] == 0


def test_partition_stats_sum_to_total(spark, data_root):
    stats = upkeep.partition_stats(spark, os.path.join(data_root, "sf0.001")).collect()
    total = [r for r in stats if r["date"] is None][0]
    parts = [r for r in stats if r["date"] is not None]
    assert sum(r["row_count"] for r in parts) == total["row_count"]
    assert [r["date"] for r in parts] == sorted((r["date"] for r in parts), reverse=True)


def test_batch_run_empty_range_reports_zero(spark, small_dir):
    from herdlens.plans.batch import run_batch_processing
    out = run_batch_processing(spark, small_dir, scratch_path(spark, "empty-run"), dt.date(2023, 1, 1), dt.date(2023, 1, 2))
    assert sorted((r["dataset"], r["row_count"], r["status"]) for r in out.collect()) == [
        ("behavior_patterns", 0, "success"), ("livestock_health", 0, "success"), ("ml_features", 0, "success")]


def test_refresh_in_place_equals_refresh_in_memory(spark, small_dir):
    from herdlens.operators.quality import arrival_time
    from herdlens.plans import views
    tel = read_table(spark, small_dir, "telemetry")
    arrival = arrival_time("processing_flags")
    known = tel.filter(arrival.isNull() | (arrival < F.lit(dt.datetime(2024, 3, 20)).cast("timestamp")))
    want = R.refresh_rollup(R.rollup_hourly(known), tel, dt.datetime(2024, 3, 18), dt.datetime(2024, 3, 20, 12, 30))
    got = views.refresh_rollup(spark, small_dir)
    assert _rows(got.select(*want.columns)) == _rows(want)
