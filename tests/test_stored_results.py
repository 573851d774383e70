"""Steps that change stored tables: what was written is read back, and a second run changes nothing."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from herdlens import schemas
from herdlens.operators import ingest as I
from herdlens.operators import scoring as SC
from herdlens.operators import tables as U
from herdlens.session import scratch_path
from tests.helpers import T0, entity_rows, table, telemetry_rows


def test_retention_removes_old_days_and_cuts_one(spark):
    as_of = dt.datetime(2024, 4, 1, 12)
    times = [dt.datetime(1970, 1, 1), dt.datetime(2024, 3, 20, 5), dt.datetime(2024, 3, 22, 11), dt.datetime(2024, 3, 22, 12),
             dt.datetime(2024, 3, 22, 12), dt.datetime(2024, 3, 30)]
    rows = telemetry_rows(spark, [dict(timestamp=t, sensor_id=str(i), entity_id="e") for i, t in enumerate(times)])
    path = scratch_path(spark, "retention-test")
    U.write_partitioned(rows.withColumn("date", F.to_date("timestamp")), path, ["date"])
    name = f"retention_{path.rpartition('-')[2]}"
    U.register_table(spark, path, name, StructType([*rows.schema, StructField("date", DateType())]), ["date"])
    assert U.retain_partitions(spark, name, as_of, scratch_path(spark, "cut"), keep_days=10) == (3, 3)
    assert sorted(r[0] for r in spark.table(name).select("sensor_id").collect()) == ["3", "4", "5"]
    assert U.retain_partitions(spark, name, as_of, scratch_path(spark, "cut"), keep_days=10) == (3, 0)
    spark.sql(f"DROP TABLE {name}")


def test_device_messages_are_appended_and_rejects_kept(spark):
    def message(i, device):
        value = json.dumps({"device_id": device, "timestamp": "2024-03-10T12:00:00Z", "metrics": {"temperature": "38.5"}})
        return dict(topic="t", kafka_partition=0, kafka_offset=i, value=value)
    sensors = table(spark, schemas.SENSORS, [dict(id="s1", device_id="d1", entity_id="e1", is_active=True)])
    messages = table(spark, schemas.MESSAGES, [message(0, "d1"), message(1, "lost"), message(2, "d1"), dict(topic="t", kafka_offset=3, value="no")])
    target = scratch_path(spark, "ingest-test")
    for times in (1, 2):
        assert I.append_payloads(messages, sensors, target) == {"accepted": 2, "rejected": 1}
        assert I.stored_payloads(spark, target, I.ACCEPTED).count() == 2 * times
    rejects = I.stored_payloads(spark, target, I.REJECTED).distinct().collect()
    assert [(r.kafka_offset, r.reason, r.payload) for r in rejects] == [(1, "unknown_device", message(1, "lost")["value"])]
    assert {(r.sensor_id, r.entity_id, r.temperature) for r in I.stored_payloads(spark, target, I.ACCEPTED).collect()} == {("s1", "e1", 38.5)}


def test_patches_keep_every_other_field(spark):
    metadata = '{"species":"cattle","weight_kg":"450","age_months":30,"health_status":"healthy","tags":[1,{"a":2.5}]}'
    entities = entity_rows(spark, [dict(id="a", external_id="x", farm_id="F", name="Ada", entity_metadata=metadata, updated_at=T0, created_at=T0),
                                   dict(id="b", name="Bea", entity_metadata=None), dict(id="c", name="Cox", entity_metadata=metadata)])
    patches = spark.createDataFrame([("a", None, None, 470.5, "monitoring", False), ("b", "Bo", None, None, "monitoring", None)],
                                    "id string, name string, description string, weight_kg double, health_status string, is_active boolean")
    as_of = dt.datetime(2024, 4, 1)
    rows = {r.id: r for r in U.patch_entities(entities, patches, as_of).collect()}
    assert json.loads(rows["a"].entity_metadata) == json.loads(metadata) | {"weight_kg": 470.5, "health_status": "monitoring"}
    assert (rows["a"].external_id, rows["a"].farm_id, rows["a"].created_at, rows["a"].updated_at, rows["a"].is_active) == ("x", "F", T0, as_of, False)
    assert json.loads(rows["b"].entity_metadata) == {"health_status": "monitoring"} and rows["b"].name == "Bo"
    assert rows["c"].entity_metadata == metadata and not rows["c"].patched
    again = U.patch_entities(U.patch_entities(entities, patches, as_of).drop("patched"), patches, as_of)
    assert U.patchable_fields(again).exceptAll(U.patchable_fields(U.patch_entities(entities, patches, as_of))).isEmpty()


def test_scores_are_stored_once_and_found_without_a_shuffle(spark):
    vectors = [[float(i == j) for j in range(64)] for i in range(5)]
    rows = table(spark, schemas.EMBEDDINGS, [dict(vec_id=i, embedding=vectors[i % 5]) for i in range(8)])
    path = scratch_path(spark, "scores-test")
    name = f"scores_{path.rpartition('-')[2]}"
    first, report = SC.score_with_store(rows, SC.cosine_model(), name, path)
    assert report == {"hits": 3, "misses": 5, "hit_rate": pytest.approx(3 / 8)}
    again, report = SC.score_with_store(rows, SC.cosine_model(), name, path)
    assert report == {"hits": 8, "misses": 0, "hit_rate": 1.0} and spark.table(name).count() == 5
    assert first.drop("cache_hit").exceptAll(again.drop("cache_hit")).isEmpty()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        looked_up = rows.selectExpr("sha2(to_json(embedding), 256) content_hash").join(spark.table(name), "content_hash")
        plan = looked_up._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning") == 1
    spark.sql(f"DROP TABLE {name}")
