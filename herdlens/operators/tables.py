"""Table upkeep: partitioned writes, snapshots, schema-evolving appends,
incremental sync, key-checked inserts, patches, upserts, compaction,
retention, partition statistics and range exports.

Plain Parquet has no atomic replace, so jobs that rewrite data write a new
folder first and switch to it only when it is complete; they assume one
writer per table.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.functions.fields import parse_doc, with_metadata
from herdlens.session import EPOCH, broadcast_if_small, cut_lineage, path_exists, settings, utc

SMALLEST_WRITE = "16k"  # shuffled rows that are worth a task of their own when many files are written


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None,
                      max_records_per_file: int = 1_000_000, mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_by``, clustered and sorted within
    files, replacing only the partitions written (dynamic overwrite). Rows are
    rebalanced at runtime: a large partition is written by several tasks, and
    small ones share a task. Opening a file costs more than writing a few rows, so
    even a small output of many partitions is dealt to all cores."""
    out = df.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else df
    if cluster_by:
        out = out.sortWithinPartitions(*partition_by, *cluster_by)
    with settings(df.sparkSession, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": SMALLEST_WRITE}):
        (out.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(*partition_by).parquet(path))


def store_partitioned(df: DataFrame, path: str, partition_by: list[str], cluster_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` with ``write_partitioned`` and return the stored rows."""
    write_partitioned(df, path, partition_by, cluster_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def refresh_statistics(spark: SparkSession, path: str, name: str, schema, partition_by: list[str] | None = None) -> int:
    """Register the folder with ``register_table`` and compute table statistics;
    returns the row count recorded in them. Each task lists many partitions, not one."""
    register_table(spark, path, name, schema, partition_by)
    listing_tasks = str(4 * spark.sparkContext.defaultParallelism)
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks}):
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Statistics").first()
    found = re.search(r"(\d+) rows", described["data_type"]) if described else None
    return int(found.group(1)) if found else 0


def register_table(spark: SparkSession, path: str, name: str, schema, partition_by: list[str] | None = None) -> None:
    """Register the Parquet folder as an external catalog table (``schema``,
    partitioned by ``partition_by``) and pick up its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = partition_by or []
    cols = [f for f in schema.fields if f.name not in parts] + [schema[c] for c in parts]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    clause = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in parts)})" if parts else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{clause} LOCATION '{path}'")
    if parts:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def publish_snapshot(mart: DataFrame, target: str, as_of: dt.datetime, days: int = 7) -> int:
    """Replace ``target`` with mart rows of the last ``days`` days; an empty
    selection leaves the target as it is. Returns the rows published."""
    lo = (as_of - dt.timedelta(days=days)).date()
    recent = mart.filter(F.col("date") >= F.lit(str(lo)).cast("date"))
    if recent.isEmpty():
        return 0
    recent.write.mode("overwrite").parquet(target)
    return mart.sparkSession.read.parquet(target).count()


def append_evolving(df: DataFrame, target: str, partition_by: list[str] | None = None) -> None:
    """Append, allowing new nullable columns; older files read NULL for them
    when the table is read with ``mergeSchema``."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def read_evolving(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(target)


def sync_incremental(telemetry: DataFrame, entities: DataFrame, target: DataFrame | None,
                     as_of: dt.datetime, lookback_hours: int = 24, empty_days: int = 7,
                     min_quality: float = 0.7) -> DataFrame:
    """Rows to append to the warehouse copy: good-quality telemetry with its farm,
    from ``max(target.timestamp) - lookback`` (or ``as_of - empty_days``) up to
    ``as_of``, keyed by (timestamp, sensor_id) and never appending a known key.

    A key repeated in the source yields one row: the earliest arrival, then the
    smallest metrics text. Known keys are only looked for from the start of the
    loaded range on; a target partitioned by ``date`` reads just those days.
    """
    end = utc(as_of)
    newest = None if target is None else _newest(target)
    start = (newest - dt.timedelta(hours=lookback_hours)) if newest is not None else as_of - dt.timedelta(days=empty_days)
    src = telemetry.filter((F.col("timestamp") >= utc(start)) & (F.col("timestamp") < end) &
                           (F.col("data_quality_score") >= min_quality))
    farms = entities.select(F.col("id").alias("entity_id"), "farm_id")
    src = src.join(broadcast_if_small(farms), "entity_id", "inner")
    arrival = parse_doc("processing_flags", ["ingested_at"])["ingested_at"].try_cast("timestamp")
    # One row per key: the aggregate keeps the best row by (arrival NULL last, arrival, metrics).
    # Rows still tied after arrival and metrics are told apart by their other
    # values (NULLs first), so the pick is deterministic.
    order = F.struct(arrival.isNull().alias("a0"), arrival.alias("a1"), F.col("metrics").alias("a2"),
                     *[F.col(c).alias(f"t{i}") for i, c in enumerate(
                         ["processing_flags", "location", "temperature", "battery_level", "signal_strength",
                          "data_quality_score", "is_anomaly", "entity_id"])])
    cols = ["timestamp", "sensor_id", "entity_id", "farm_id", "metrics", "location", "temperature",
            "battery_level", "signal_strength", "data_quality_score", "is_anomaly", "processing_flags"]
    cols += [c for c in telemetry.columns if c not in cols]  # fields that the source has gained
    best = src.groupBy("timestamp", "sensor_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("r")).select("r.*")
    if target is not None:
        known = target.filter((F.col("timestamp") >= utc(start)) & (F.col("timestamp") < end))
        if "date" in target.columns:
            known = known.filter(F.col("date") >= F.to_date(utc(start)))
        best = best.join(known.select("timestamp", "sensor_id"), ["timestamp", "sensor_id"], "left_anti")
    return best.select(*cols, utc(as_of).alias("ingestion_timestamp"))


def _newest(target: DataFrame) -> dt.datetime | None:
    """The greatest timestamp of a table; of one partitioned by ``date``, only the last day is read."""
    if "date" in target.columns:
        target = target.filter(F.col("date") == F.lit(target.agg(F.max("date")).first()[0]).cast("date"))
    micros = target.agg(F.unix_micros(F.max("timestamp"))).first()[0]
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def run_sync(spark: SparkSession, telemetry: DataFrame, entities: DataFrame, target_path: str,
             as_of: dt.datetime) -> int:
    """Append the new rows to the day-partitioned target; returns the row count appended."""
    target = read_evolving(spark, target_path) if path_exists(spark, target_path) else None
    rows = sync_incremental(telemetry, entities, target, as_of)
    rows = cut_lineage(rows.withColumn("date", F.to_date("timestamp")))
    append_evolving(rows, target_path, ["date"])
    return rows.count()


def insert_new_keys(animals: DataFrame, collars: DataFrame, known_animals: DataFrame | None = None,
                    known_collars: DataFrame | None = None) -> DataFrame:
    """Decide which animals and collars a registry accepts.

    ``known_animals`` and ``known_collars`` are the registry's rows, none by default.
    A key that it holds is duplicate_key, and its animals may carry new collars.
    Animals: per (external_id, farm_id) the earliest created (NULL last, ties to
    the smallest id) is accepted; the rest are duplicate_key. Collars of an
    unaccepted animal are unknown_parent; per device_id the smallest id among
    the rest is accepted.
    """
    a_order = F.struct(F.col("created_at").isNull(), F.col("created_at"), F.col("id"))
    firsts = animals.groupBy("external_id", "farm_id").agg(F.min(a_order)["id"].alias("first_id"))
    if known_animals is not None:
        known = known_animals.select(F.col("external_id").alias("known_external"), F.col("farm_id").alias("known_farm"))
        firsts = firsts.join(known, F.col("external_id").eqNullSafe(F.col("known_external")) &
                             F.col("farm_id").eqNullSafe(F.col("known_farm")), "left_anti")
    a = animals.join(firsts, (animals["external_id"].eqNullSafe(firsts["external_id"])) &
                     (animals["farm_id"].eqNullSafe(firsts["farm_id"])), "left") \
        .select(animals["id"], F.coalesce(animals["id"] == F.col("first_id"), F.lit(False)).alias("accepted"))
    a_out = a.select(F.lit("animal").alias("kind"), F.col("id").alias("record_id"), "accepted",
                     F.when(~F.col("accepted"), "duplicate_key").alias("reason"))
    ok_ids = a.filter("accepted").select(F.col("id").alias("entity_id"))
    if known_animals is not None:
        ok_ids = ok_ids.unionByName(known_animals.select(F.col("id").alias("entity_id"))).distinct()
    c = collars.join(ok_ids.withColumn("__parent", F.lit(True)), "entity_id", "left")
    has_parent = F.col("__parent").isNotNull()
    first_dev = c.filter(has_parent).groupBy("device_id").agg(F.min("id").alias("__first"))
    if known_collars is not None:
        first_dev = first_dev.join(known_collars.select("device_id"), "device_id", "left_anti")
    c = c.join(first_dev, "device_id", "left")
    accepted = has_parent & F.coalesce(F.col("id") == F.col("__first"), F.lit(False))
    c_out = c.select(
        F.lit("collar").alias("kind"), F.col("id").alias("record_id"),
        accepted.alias("accepted"),
        F.when(~has_parent, "unknown_parent").when(~accepted, "duplicate_key").alias("reason"))
    return a_out.unionByName(c_out)


def register(registry: str, animals: DataFrame, collars: DataFrame) -> DataFrame:
    """Admit animals and collars to the registry stored in folder ``registry``; returns the decisions.

    Accepted rows are appended to its tables, and rejected ones, with their reason,
    to a table of their own. Rows already there stay as they are, so a second run
    accepts nothing.
    """
    spark = animals.sparkSession
    known = [spark.read.schema(rows.schema).parquet(f"{registry}/{name}") if path_exists(spark, f"{registry}/{name}") else None
             for name, rows in (("animals", animals), ("collars", collars))]
    decisions = cut_lineage(insert_new_keys(animals, collars, *known))
    for kind, rows in (("animal", animals), ("collar", collars)):
        accepted = decisions.where(F.col("accepted") & (F.col("kind") == kind)).select(F.col("record_id").alias("id"))
        rows.join(accepted, "id", "left_semi").write.mode("append").parquet(f"{registry}/{kind}s")
    decisions.where("not accepted").write.mode("append").parquet(f"{registry}/rejected")
    return decisions


PATCHED_COLUMNS = ["name", "description", "is_active"]
PATCHED_METADATA = ["weight_kg", "health_status"]


def patch_entities(entities: DataFrame, patches: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply partial updates: non-NULL patch fields replace current values and
    stamp ``updated_at``. ``patches`` has id and any of name, description,
    weight_kg, health_status, is_active (NULL = unchanged).

    Returns the whole entity table, with ``patched`` added. Weight and status are
    replaced inside the metadata, whose other fields stay as they are.
    """
    fields = [*PATCHED_COLUMNS, *PATCHED_METADATA]
    p = patches.select("id", F.lit(True).alias("patched"), *[F.col(c).alias("p_" + c) for c in fields])
    j = entities.join(p, "id", "left").withColumn("patched", F.coalesce("patched", F.lit(False)))
    news = F.to_json(F.struct(*[F.col("p_" + c).alias(c) for c in PATCHED_METADATA]))  # leaves NULL fields out
    kept = F.to_json(F.map_filter(F.from_json("entity_metadata", "map<string,variant>"), lambda key, _: F.coalesce(
        *[F.when((key == c) & F.col("p_" + c).isNotNull(), False) for c in PATCHED_METADATA], F.lit(True))))
    kept = F.coalesce(kept, F.lit("{}"))
    merged = F.when(kept == "{}", news).when(news == "{}", kept).otherwise(
        F.concat(F.substring(kept, F.lit(1), F.length(kept) - 1), F.lit(","), F.substring(news, F.lit(2), F.length(news))))
    changed = {c: F.coalesce(F.col("p_" + c), F.col(c)) for c in PATCHED_COLUMNS}
    changed["entity_metadata"] = F.when(news != "{}", merged).otherwise(F.col("entity_metadata"))
    changed["updated_at"] = F.when(F.col("patched"), utc(as_of)).otherwise(F.col("updated_at"))
    return j.select(*[changed.get(c, F.col(c)).alias(c) for c in entities.columns], "patched")


def patchable_fields(entities: DataFrame) -> DataFrame:
    """The fields of each entity that patches may change."""
    return with_metadata(entities).select("id", "name", "description", "weight_kg", "health_status", "is_active", "updated_at")


def upsert_by_key(target: DataFrame, incoming: DataFrame, keys: list[str], update_cols: list[str]) -> DataFrame:
    """Insert new keys; for known keys update only ``update_cols``; keep the rest.

    A full outer join on the keys; repeating the same upsert changes nothing.
    """
    t = target.select(*keys, *[F.col(c).alias("t__" + c) for c in target.columns if c not in keys],
                      F.lit(True).alias("__t"))
    i = incoming.select(*keys, *[F.col(c).alias("i__" + c) for c in incoming.columns if c not in keys],
                        F.lit(True).alias("__i"))
    j = t.join(i, keys, "full_outer")
    cols = []
    for c in target.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c in update_cols:
            cols.append(F.when(F.col("__i").isNotNull(), F.col("i__" + c)).otherwise(F.col("t__" + c)).alias(c))
        else:
            inc = F.col("i__" + c) if c in incoming.columns else F.lit(None)
            cols.append(F.when(F.col("__t").isNotNull(), F.col("t__" + c)).otherwise(inc).alias(c))
    return j.select(*cols, F.col("__i").isNotNull().alias("in_incoming"))


def compact_partitions(spark: SparkSession, path: str, as_of: dt.datetime, older_than_days: int = 7,
                       date_col: str = "date", staging: str | None = None) -> DataFrame:
    """Rewrite day partitions older than the cutoff as few files grouped by
    entity and sorted by (timestamp, sensor_id); rows are unchanged.

    The old partitions are written to a staging folder first; each partition
    folder is switched only after the whole rewrite has completed. Returns
    (date, row_count) per compacted partition.
    """
    cutoff = (as_of - dt.timedelta(days=older_than_days)).date()
    table = spark.read.parquet(path)
    old = table.filter(F.col(date_col) < F.lit(str(cutoff)).cast("date"))
    counts = old.groupBy(date_col).agg(F.count(F.lit(1)).alias("row_count"))
    # Materialise the counts before any file is replaced.
    counts = cut_lineage(counts)
    staged = staging or f"{path.rstrip('/')}/_compact_staging"
    (old.repartitionByRange(date_col, "entity_id")
     .sortWithinPartitions(date_col, "entity_id", "timestamp", "sensor_id")
     .write.mode("overwrite").partitionBy(date_col).parquet(staged))
    rewritten = spark.read.parquet(staged)
    # Switch: dynamic overwrite replaces exactly the rewritten partitions.
    rewritten.select(*table.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col).parquet(path)
    spark.catalog.clearCache()
    refresh_statistics(spark, path, f"compacted_{uuid.uuid4().hex[:12]}", table.schema, [date_col])
    return counts.select(F.col(date_col).alias("date"), "row_count")


def apply_retention(df: DataFrame, as_of: dt.datetime, keep_days: int = 90, time_col: str = "timestamp") -> tuple[DataFrame, DataFrame]:
    """Split rows at the cutoff: (kept rows, one-row report of kept and dropped)."""
    cutoff = utc(as_of - dt.timedelta(days=keep_days))
    old = F.col(time_col) < cutoff
    report = df.agg(F.count_if(~old | F.col(time_col).isNull()).alias("kept_rows"),
                    F.count_if(old).alias("dropped_rows"))
    return df.filter(~old | F.col(time_col).isNull()), report


def retain_partitions(spark: SparkSession, table: str, as_of: dt.datetime, new_folder: str, keep_days: int = 90,
                      date_col: str = "date", time_col: str = "timestamp") -> tuple[int, int]:
    """Remove old rows from a day-partitioned catalog table; returns the rows kept and dropped.

    Days before the cutoff leave the catalog as whole partitions. Only the cutoff's own day
    is written again, to ``new_folder``, and its partition moves there. Rows without a time
    stay. The files of dropped partitions are left to the storage's own clean-up.
    """
    cutoff = as_of - dt.timedelta(days=keep_days)
    day = F.lit(str(cutoff.date())).cast("date")
    old = F.col(time_col) < utc(cutoff)
    rows = spark.table(table)
    kept, dropped = rows.agg(F.count_if(F.coalesce(~old, F.lit(True))), F.count_if(old)).first()
    past = [r[0] for r in rows.filter(F.col(date_col) < day).select(date_col).distinct().collect()]
    cut = rows.filter(F.col(date_col) == day)
    if not cut.filter(old).isEmpty():
        cut.filter(~old).drop(date_col).write.parquet(new_folder)
        spark.sql(f"ALTER TABLE {table} PARTITION ({date_col}='{cutoff.date()}') SET LOCATION '{new_folder}'")
    if past:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS " + ", ".join(f"PARTITION ({date_col}='{d}')" for d in past))
    spark.catalog.refreshTable(table)
    return kept, dropped


def partition_stats(spark: SparkSession, path: str, date_col: str = "date") -> DataFrame:
    """Per partition: time range, rows, files and bytes, newest first, plus a total row."""
    t = spark.read.parquet(path).select(date_col, "timestamp", "_metadata.file_path", "_metadata.file_size")
    per_file = t.groupBy(date_col, "file_path").agg(
        F.min("timestamp").alias("min_time"), F.max("timestamp").alias("max_time"),
        F.count(F.lit(1)).alias("row_count"), F.max("file_size").alias("size"))
    g = per_file.groupingSets([[date_col], []], date_col).agg(
        F.min("min_time").alias("min_time"), F.max("max_time").alias("max_time"),
        F.sum("row_count").alias("row_count"), F.count(F.lit(1)).alias("file_count"),
        F.sum("size").alias("size_bytes"))
    return g.select(F.col(date_col).alias("date"), "min_time", "max_time", "row_count", "file_count",
                    F.col("size_bytes").cast("bigint").alias("size_bytes")) \
        .orderBy(F.col("date").desc_nulls_last())


def export_range(df: DataFrame, start: dt.date, end: dt.date, fmt: str, folder: str,
                 time_col: str = "alert_timestamp") -> int:
    """Write rows with ``start <= time < end + 1 day`` as JSON lines or CSV into
    a new folder; returns the record count (read back from the files)."""
    lo = F.lit(str(start)).cast("date").cast("timestamp")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp")
    sel = df.filter((F.col(time_col) >= lo) & (F.col(time_col) < hi))
    ts_fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    if fmt == "json":
        sel.write.mode("errorifexists").option("timestampFormat", ts_fmt).json(folder)
        back = df.sparkSession.read.schema(df.schema).option("timestampFormat", ts_fmt).json(folder)
    elif fmt == "csv":
        sel.write.mode("errorifexists").option("header", True).option("timestampFormat", ts_fmt).csv(folder)
        back = df.sparkSession.read.schema(df.schema).option("header", True).option("timestampFormat", ts_fmt).csv(folder)
    else:
        raise ValueError("format must be 'json' or 'csv'")
    return back.count()


def refresh_rollup_table(spark: SparkSession, path: str, readings: DataFrame, since: dt.datetime,
                         until: dt.datetime, rollup_fn, schema) -> None:
    """Refresh a stored hourly rollup partitioned by ``day``: recompute the
    buckets of the range widened to whole hours and rewrite only the day
    partitions those buckets fall in (their other buckets are carried over)."""
    from herdlens.operators.rollups import widen_to_hours

    lo, hi = widen_to_hours(since, until)
    lo_c, hi_c = utc(lo), utc(hi)
    stored = spark.read.schema(schema).parquet(path)
    in_range = (F.col("bucket") >= lo_c) & (F.col("bucket") < hi_c)
    days = (F.col("day") >= F.lit(lo.date().isoformat()).cast("date")) & \
        (F.col("day") <= F.lit((hi - dt.timedelta(microseconds=1)).date().isoformat()).cast("date"))
    fresh = rollup_fn(readings.filter((F.col("timestamp") >= lo_c) & (F.col("timestamp") < hi_c))) \
        .withColumn("day", F.to_date("bucket"))
    carried = stored.filter(days & ~in_range)
    # Materialise before replacing the partitions it was read from.
    merged = cut_lineage(carried.unionByName(fresh.select(*stored.columns)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def split_valid(df: DataFrame, valid_path: str, quarantine_path: str, flag: str = "is_valid") -> None:
    """Write valid rows to one table and quarantined rows, with their broken rules, to another."""
    df.filter(F.col(flag)).drop(flag).write.mode("errorifexists").parquet(valid_path)
    df.filter(~F.col(flag)).drop(flag).write.mode("errorifexists").parquet(quarantine_path)
