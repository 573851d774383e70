import datetime as dt

import pytest
from pyspark.sql import functions as F

from herdlens.operators import monitoring
from herdlens.operators.features import ML_COLUMNS
from herdlens.plans import batch

START = dt.datetime(2024, 3, 10, 12, tzinfo=dt.timezone.utc)


def test_request_rates_of_sliding_windows(spark):
    # Made-up requests: status 499 and 600 are no server errors, 500 and 599 are.
    requests = [(START + dt.timedelta(seconds=s), status, float(ms))
                for s, status, ms in [(0, 200, 1), (29, 499, 2), (30, 500, 3), (299, 599, 4), (300, 600, 5)]]
    rows = monitoring.request_rates(spark.createDataFrame(requests, "logged_at timestamp, status_code int, process_time_ms double"))
    got = {r.seconds: r for r in rows.withColumn("seconds", F.unix_timestamp("window_start") - int(START.timestamp())).collect()}
    assert set(got) == set(range(-270, 301, 30))
    assert [(got[s].requests, got[s].errors) for s in (-270, -240, 0, 30, 300)] == [(2, 0), (3, 1), (4, 2), (3, 2), (1, 0)]
    assert got[0].request_rate == pytest.approx(4 / 300) and got[0].error_ratio == 0.5 and got[0].p95_ms == 4


def test_training_table_has_one_row_with_forty_columns_per_animal_reading(spark, small_dir):
    table = batch.batch_ml_features(spark, small_dir).cache()
    assert table.columns == ML_COLUMNS and len(set(ML_COLUMNS)) == 40
    telemetry, entities = (spark.read.parquet(f"{small_dir}/{name}.parquet") for name in ("telemetry", "entities"))
    animals = entities.where("entity_type = 'livestock'").select(F.col("id").alias("entity_id"))
    march = telemetry.where("timestamp >= '2024-03-01' and timestamp < '2024-04-01'").join(animals, "entity_id", "left_semi")
    assert table.count() == march.count() > 0
    assert table.where("species is not null and breed is not null").count() > 0
    assert table.where("is_night = 1 and hour between 7 and 21").count() == 0
    table.unpersist()
