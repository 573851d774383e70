import datetime as dt
import json

from pyspark.sql import functions as F

from herdlens import schemas
from herdlens.operators import tables as U
from herdlens.session import scratch_path
from tests.helpers import entity_rows, table, telemetry_rows


def test_sync_twice_appends_nothing(spark):
    as_of = dt.datetime(2024, 4, 1)
    rows = [dict(timestamp=dt.datetime(2024, 3, 31, h), sensor_id="s", entity_id="e", metrics=json.dumps({"k": h}),
                 data_quality_score=0.9, processing_flags=json.dumps({"ingested_at": f"2024-03-31T{h:02d}:00:09Z"}))
            for h in range(5)]
    rows.append(dict(rows[0], metrics="{}", processing_flags=None))
    tel = telemetry_rows(spark, rows)
    ents = entity_rows(spark, [dict(id="e", external_id="x", entity_type="livestock", farm_id="F")])
    target = scratch_path(spark, "sync-test")
    assert U.run_sync(spark, tel, ents, target, as_of) == 5
    first = U.read_evolving(spark, target)
    assert first.filter(F.col("timestamp") == dt.datetime(2024, 3, 31, 0)).first()["metrics"] == json.dumps({"k": 0})
    again = U.sync_incremental(tel, ents, first, as_of)
    assert again.count() == 0


def test_upsert_is_idempotent(spark):
    t = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "k string, v int, keep string")
    i = spark.createDataFrame([("b", 5, "z"), ("c", 7, "w")], "k string, v int, keep string")
    once = U.upsert_by_key(t, i, ["k"], ["v"]).drop("in_incoming")
    twice = U.upsert_by_key(once, i, ["k"], ["v"]).drop("in_incoming")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r["k"]: (r["v"], r["keep"]) for r in once.collect()} == {"a": (1, "x"), "b": (5, "y"), "c": (7, "w")}


def test_insert_new_keys_laws(spark):
    animals = entity_rows(spark, [
        dict(id="1", external_id="t", farm_id="F", entity_type="livestock", created_at=dt.datetime(2024, 1, 2)),
        dict(id="2", external_id="t", farm_id="F", entity_type="livestock", created_at=dt.datetime(2024, 1, 1)),
        dict(id="3", external_id="u", farm_id="F", entity_type="livestock", created_at=None)])
    collars = table(spark, schemas.SENSORS, [dict(id="c1", device_id="D", entity_id="2", sensor_type_id=1),
                                             dict(id="c0", device_id="D", entity_id="3", sensor_type_id=1),
                                             dict(id="c2", device_id="E", entity_id="1", sensor_type_id=1)])
    out = {(r["kind"], r["record_id"]): (r["accepted"], r["reason"]) for r in U.insert_new_keys(animals, collars).collect()}
    assert out[("animal", "2")] == (True, None) and out[("animal", "1")] == (False, "duplicate_key")
    assert out[("collar", "c2")] == (False, "unknown_parent")
    assert out[("collar", "c0")] == (True, None) and out[("collar", "c1")] == (False, "duplicate_key")


def test_compaction_keeps_rows(spark):
    rows = [dict(timestamp=dt.datetime(2024, 3, d, h), sensor_id="s", entity_id=f"e{h % 3}") for d in (1, 2, 30)
            for h in range(6)]
    df = telemetry_rows(spark, rows).withColumn("date", F.to_date("timestamp"))
    path = scratch_path(spark, "compact-test")
    df.repartition(4).write.partitionBy("date").parquet(path)
    before = sorted(spark.read.parquet(path).collect())
    counts = {r["date"].day: r["row_count"] for r in U.compact_partitions(
        spark, path, dt.datetime(2024, 4, 1), staging=scratch_path(spark, "compact-stage")).collect()}
    assert counts == {1: 6, 2: 6}
    assert sorted(spark.read.parquet(path).collect()) == before


def test_small_output_of_many_partitions_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(40_000).select((F.col("id") % 200).alias("part"), F.xxhash64("id").alias("value"))
    U.write_partitioned(rows, str(tmp_path / "out"), ["part"], ["value"])
    files = list((tmp_path / "out").glob("part=*/*.parquet"))
    assert len(files) == 200 and len({f.name.split("-")[1] for f in files}) > 1
    assert spark.read.parquet(str(tmp_path / "out")).count() == 40_000
