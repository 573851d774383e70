import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from herdlens.functions.fields import as_double
from herdlens.operators.behavior import hourly_activity
from herdlens.operators.tables import run_sync
from herdlens.session import path_exists, utc
from tests.helpers import T0, entity_rows, telemetry_rows

MESSAGE = '{"timestamp": "2024-03-10T12:00:00Z", "sensor_id": "s", "entity_id": "e", "metrics": {"step_count": %s}}'


@pytest.fixture(params=["UTC", "America/New_York", "Asia/Tokyo"])
def clock(request):
    """The driver's own time zone."""
    before = os.environ.get("TZ")
    os.environ["TZ"] = request.param
    time.tzset()
    yield request.param
    os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
    time.tzset()


def test_moments_are_utc_under_any_clock(spark, clock):
    aware = dt.datetime(2024, 3, 10, 14, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    row = spark.range(1).select(F.date_format(utc(T0), "yyyy-MM-dd HH:mm").alias("a"), (utc(aware) == utc(T0)).alias("b")).first()
    assert tuple(row) == ("2024-03-10 12:00", True)


def test_sync_appends_once_and_takes_new_columns(spark, clock, tmp_path):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ticks = telemetry_rows(spark, [{"sensor_id": str(i), "entity_id": "e", "metrics": "{}", "data_quality_score": 0.9} for i in range(3)])
    rows = ticks.withColumn("timestamp", utc(T0)).withColumn("vendor", F.lit("acme"))
    entities, path = entity_rows(spark, [{"id": "e", "farm_id": "FARM_A"}]), str(tmp_path / "copy")
    as_of = T0 + dt.timedelta(hours=1)
    assert not path_exists(spark, path)
    assert run_sync(spark, rows.drop("vendor").where("sensor_id = '0'"), entities, path, as_of) == 1
    assert run_sync(spark, rows, entities, path, as_of) == 2
    assert run_sync(spark, rows, entities, path, as_of) == 0
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    assert sorted((r.sensor_id, r.vendor) for r in stored.collect()) == [("0", None), ("1", "acme"), ("2", "acme")]


def test_text_with_letters_is_no_number(spark):
    df = spark.createDataFrame([("12",), ("12d",), ("1e3",), ("0x1p3",), ("NaN",), (" 7 ",)], "t string")
    assert [r[0] for r in df.select(as_double(F.col("t"))).collect()] == [12.0, None, 1000.0, None, None, 7.0]


def test_a_mean_on_the_cut_off_is_not_above_it(spark):
    rows = [("e", T0, a, 1) for a in (5.5, 6.3, 7.9, 8.3)]
    got = hourly_activity(spark.createDataFrame(rows, "entity_id string, timestamp timestamp, activity_level double, step_count long")).first()
    assert not got.is_feeding
