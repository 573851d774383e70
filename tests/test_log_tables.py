"""Streams over a message log in several parts, with restarts, against one run over all of it."""

import json

import pytest
from herdlens.sources.tables import read_table
from herdlens.streaming import alerts as A
from tests.helpers import table


def rounded(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.collect()), key=repr)


@pytest.fixture(scope="module")
def messages(spark, small_dir):
    return read_table(spark, small_dir, "messages")


def test_each_record_is_published_once_after_restarts(spark, tmp_path):
    folder, schema = str(tmp_path), "entity_id string, n long, at timestamp"
    for i in range(3):
        spark.range(5).selectExpr("concat('e', id) entity_id", f"if(id = 4, null, id + {i * 10}) n", "timestamp_seconds(id) at") \
            .write.mode("append").parquet(f"{folder}/results")
        for _ in range(2):  # the second start finds nothing new
            rows = spark.readStream.schema(schema).parquet(f"{folder}/results")
            A.publish(rows, "herd", f"{folder}/sink", f"{folder}/checkpoints").awaitTermination()
    got = sorted(map(tuple, A.published(spark, f"{folder}/sink", ["herd", "none"]).collect()))
    assert len(got) == 15 and len(set(got)) == 13
    assert ("herd", "e1", '{"entity_id":"e1","n":11,"at":"1970-01-01T00:00:01.000000Z"}') in got
    assert got.count(("herd", "e4", '{"entity_id":"e4","n":null,"at":"1970-01-01T00:00:04.000000Z"}')) == 3
