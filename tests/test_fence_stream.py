"""The live fence monitor gives the batch result whatever the micro-batch split
and arrival order, including late fixes."""

import os

from pyspark.sql import functions as F

from herdlens import schemas
from herdlens.operators import geo as GO
from herdlens.sources.tables import read_table
from herdlens.streaming import fences as SF


def test_stream_equals_batch_with_late_fixes(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    fixes = read_table(spark, folder, "fixes")
    ents = read_table(spark, folder, "entities")
    fences = read_table(spark, folder, "fences")
    want = sorted(tuple(r) for r in GO.alert_cooldown(GO.scored_violations(fixes, ents, fences))
                  .select(*SF.ALERT_COLUMNS).collect())
    src = tmp_path / "fixes"
    # Four arrival groups; the third holds fixes from early in the track (late arrivals).
    groups = fixes.withColumn("g", F.when(F.dayofmonth("timestamp") % 7 == 3, 2)
                              .otherwise(F.pmod(F.dayofmonth("timestamp"), 3)))
    for i, g in enumerate([0, 1, 2]):
        groups.filter(F.col("g") == g).drop("g").coalesce(1).write.parquet(str(src / f"part-{i}"))
    stream = spark.readStream.schema(schemas.FIXES).option("maxFilesPerTrigger", 1).parquet(str(src / "*"))
    q = SF.start_fence_alerts(spark, stream, lambda s: ents, lambda s: fences, str(tmp_path / "store"),
                              str(tmp_path / "alerts"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in SF.read_alerts(spark, str(tmp_path / "alerts")).collect())
    assert got == want and len(want) > 10
