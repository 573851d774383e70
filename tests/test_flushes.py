"""Early flushes of a live stream against the groups of the stored readings. The readings are made up."""

import datetime as dt
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from herdlens.streaming import flushes
from herdlens.streaming import windows as W
from tests.helpers import T0

SCHEMA = ("topic string, kafka_partition int, kafka_offset long, timestamp timestamp, sensor_id string, entity_id string, "
          "heart_rate double, activity_level double, temperature double, step_count long, data_quality_score double, kafka_timestamp timestamp")


def reading(i, second, entity="cow"):
    at = T0 + dt.timedelta(seconds=second)
    return ("t", 0, i, at, "s", entity, 60.0 + i if i % 4 else None, float(i % 9), None if entity == "goat" else 38.5, i, 0.9, at)


def rounded(groups):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in groups.collect())


@pytest.mark.parametrize("parts", [1, 3])
def test_groups_equal_the_stored_ones_after_restarts(spark, parts):
    folder = tempfile.mkdtemp(prefix="herdlens-test-")
    rows = [reading(i, 12 * i) for i in range(60)] + [reading(i, 100 + i, "goat") for i in range(23)]
    rows.sort(key=lambda r: r[-1])
    size = -(-len(rows) // parts)
    for start in range(0, len(rows), size):  # every part is read by a query that starts anew from the checkpoint
        spark.createDataFrame(rows[start:start + size], SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in")
        flushes.start_count_flushes(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    columns = ["entity_id", "window_start", "group_index", *flushes.METRICS]
    expected = W.count_flush(W.kept_readings(spark.createDataFrame(rows, SCHEMA))).select(columns)
    got = flushes.all_groups(spark, f"{folder}/out", f"{folder}/checkpoint").select(columns)
    assert rounded(got) == rounded(expected)
    goats = got.where("entity_id = 'goat'").orderBy("window_start", "group_index").select("reading_count").collect()
    assert [r[0] for r in goats] == [10, 10, 3]
    # Full groups leave before their window ends.
    early = spark.read.parquet(f"{folder}/out").where("entity_id = 'goat'").agg(F.count_if(F.col("reading_count") == 10)).first()[0]
    assert early == 2


def test_late_readings_of_a_closed_window_are_dropped(spark):
    folder = tempfile.mkdtemp(prefix="herdlens-test-")
    for rows in ([reading(0, 0), reading(1, 900)], [reading(2, 10), reading(3, 901)]):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in")
        flushes.start_count_flushes(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    got = flushes.all_groups(spark, f"{folder}/out", f"{folder}/checkpoint").collect()
    assert sorted((r.window_start, r.reading_count) for r in got) == [(T0, 1), (T0 + dt.timedelta(seconds=900), 2)]


def test_small_groups_are_cheap():
    reading = (0, "s", "t", 0, 1, 60.0, None, 38.5, None, 0.9, True)
    assert flushes.group_metrics([reading, reading]) == (2, 60.0, 0.0, 38.5, None, 0.9, 2)
    start = time.process_time()
    for _ in range(2_000):
        flushes.group_metrics([reading] * 10)
    assert time.process_time() - start < 1  # a data frame for each group takes several times as long
