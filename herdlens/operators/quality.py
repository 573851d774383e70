"""Data quality: row and table expectations, the pipeline gate, the weighted
scorecard, threshold and profile reports, expectation suites, and record and
fence validation.

Every check runs over whole tables as one aggregation of conditional counts
(a single scan with a partial aggregate), never over a sample.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlens.functions.fields import as_double, parse_doc, point_lat, point_lon
from herdlens.operators.sequences import global_rank
from herdlens.session import utc

TELEMETRY_COLUMNS = ["timestamp", "sensor_id", "entity_id", "metrics", "location", "temperature",
                     "battery_level", "signal_strength", "data_quality_score", "is_anomaly"]


@dataclass
class Rule:
    """A row-level expectation.

    kind: not_null | between | in_set | regex | column_ge | json_between.
    Only not_null fails on NULL; the others pass NULL or absent values.
    """
    rule_id: str
    column: str
    kind: str
    low: float | None = None
    high: float | None = None
    values: list = field(default_factory=list)
    pattern: str | None = None
    other: str | None = None
    key: str | None = None


def _full_match(pattern: str) -> str:
    p = pattern[1:] if pattern.startswith("^") else pattern
    p = p[:-1] if p.endswith("$") else p
    return f"^(?:{p})\\z"


def rule_failure(rule: Rule) -> Column:
    """Condition that is true when a row breaks ``rule``."""
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "between":
        return c.isNotNull() & ((c < rule.low) | (c > rule.high))
    if rule.kind == "in_set":
        return c.isNotNull() & ~c.isin(*rule.values)
    if rule.kind == "regex":
        return c.isNotNull() & ~c.rlike(_full_match(rule.pattern))
    if rule.kind == "column_ge":
        o = F.col(rule.other)
        return c.isNotNull() & o.isNotNull() & (c < o)
    if rule.kind == "json_between":
        text = parse_doc(rule.column, [rule.key])[rule.key]
        v = as_double(text)
        return text.isNotNull() & (v.isNull() | (v < rule.low) | (v > rule.high))
    raise ValueError(f"unknown rule kind {rule.kind}")


def check_rows(df: DataFrame, rules: list[Rule], table_name: str) -> DataFrame:
    """Per rule: rows checked, rows failing and success, from one aggregation."""
    aggs = [F.count(F.lit(1)).alias("__n")] + [F.count_if(rule_failure(r)).alias(f"f{i}") for i, r in enumerate(rules)]
    row = F.array(*[F.struct(F.lit(r.rule_id).alias("rule_id"), F.col(f"f{i}").alias("rows_failed"))
                    for i, r in enumerate(rules)])
    return df.agg(*aggs).select(F.col("__n").alias("rows_checked"), F.inline(row)).select(
        "rule_id", F.lit(table_name).alias("table_name"), "rows_checked", "rows_failed",
        (F.col("rows_failed") == 0).alias("success"))


# Row-level expectations of the telemetry, entity and alert tables.
TELEMETRY_ROW_RULES = [
    Rule("r1", "sensor_id", "not_null"),
    Rule("r2", "temperature", "between", -10, 50),
    Rule("r3", "battery_level", "between", 0, 100),
    Rule("r4", "signal_strength", "between", -120, -30),
    Rule("r5", "data_quality_score", "between", 0, 1),
    Rule("r6", "metrics", "json_between", 40, 200, key="heart_rate"),
    Rule("r7", "metrics", "json_between", 0, 10, key="activity_level"),
    Rule("r8", "metrics", "json_between", 0, 50000, key="step_count"),
]
ENTITY_ROW_RULES = [
    Rule("r9", "entity_type", "in_set", values=["livestock", "aquaculture", "equipment"]),
    Rule("r10", "farm_id", "regex", pattern="^FARM_[A-Z0-9]{6,12}$"),
]
ALERT_ROW_RULES = [
    Rule("r11", "severity", "in_set", values=["low", "medium", "high", "critical"]),
    Rule("r12", "resolved_at", "column_ge", other="alert_timestamp"),
]


def _has_columns(df: DataFrame, expected: list[str]) -> bool:
    return df.columns == expected


def _key_repeats(df: DataFrame, keys: list[str]) -> Column:
    return df.groupBy(*keys).count().agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))),
                                                    F.lit(0)).cast("double").alias("v"))


def check_table(telemetry: DataFrame, entities: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Table-level expectations t1-t6: column list and type, mean quality,
    freshness and key uniqueness, one row per rule."""
    spark = telemetry.sparkSession
    t1 = _has_columns(telemetry, TELEMETRY_COLUMNS)
    t2 = isinstance(telemetry.schema["timestamp"].dataType, T.TimestampType) if "timestamp" in telemetry.columns else False
    lo = utc(as_of - dt.timedelta(minutes=30))
    hi = utc(as_of + dt.timedelta(minutes=5))
    stats = telemetry.agg(F.avg("data_quality_score").alias("q"), F.max("timestamp").alias("newest"))
    t3 = stats.select(F.lit("t3").alias("rule_id"), F.col("q").alias("observed"),
                      F.coalesce((F.col("q") >= 0.7) & (F.col("q") <= 1), F.lit(False)).alias("success"))
    t4 = stats.select(F.lit("t4").alias("rule_id"), F.unix_micros("newest").cast("double") / 1e6,
                      F.coalesce((F.col("newest") >= lo) & (F.col("newest") <= hi), F.lit(False)))
    t5 = _key_repeats(telemetry, ["timestamp", "sensor_id", "entity_id"]).select(
        F.lit("t5"), F.col("v"), F.col("v") == 0)
    t6 = _key_repeats(entities, ["id"]).select(F.lit("t6"), F.col("v"), F.col("v") == 0)
    head = spark.createDataFrame([("t1", None, t1), ("t2", None, t2)],
                                 "rule_id string, observed double, success boolean")
    return head.union(t3).union(t4).union(t5).union(t6)


def quality_gate(telemetry: DataFrame) -> DataFrame:
    """Eight checks; score = share passed; passed when score >= .8 and rows exist.

    The caller stops the downstream job when ``passed`` is false.
    """
    cols_ok = _has_columns(telemetry, TELEMETRY_COLUMNS)
    ts_ok = "timestamp" in telemetry.columns and isinstance(telemetry.schema["timestamp"].dataType,
                                                            (T.TimestampType, T.TimestampNTZType))

    def nn(c):
        return F.count_if(F.col(c).isNull()) if c in telemetry.columns else F.lit(1)

    def rng(c, lo, hi):
        return F.count_if((F.col(c) < lo) | (F.col(c) > hi)) if c in telemetry.columns else F.lit(1)

    g = telemetry.agg(
        F.count(F.lit(1)).alias("row_count"),
        nn("timestamp").alias("c2"), nn("sensor_id").alias("c3"), nn("entity_id").alias("c4"),
        rng("temperature", -10, 50).alias("c5"), rng("battery_level", 0, 100).alias("c6"),
        rng("data_quality_score", 0, 1).alias("c7"))
    passed = (F.lit(int(cols_ok)) + sum((F.col(c) == 0).cast("int") for c in ["c2", "c3", "c4", "c5", "c6", "c7"])
              + F.lit(int(ts_ok)))
    return g.select("row_count", passed.cast("int").alias("checks_passed")) \
        .withColumn("score", F.col("checks_passed") / 8.0) \
        .withColumn("passed", (F.col("score") >= 0.8) & (F.col("row_count") > 0))


def arrival_time(flags: Column | str = "processing_flags") -> Column:
    """Arrival time recorded in the processing flags document."""
    return parse_doc(flags, ["ingested_at"])["ingested_at"].try_cast("timestamp")


def _distinct_rows(df: DataFrame) -> DataFrame:
    """``distinct_rows``: the number of different rows, told apart by 128 bits of hashes and by which cells are NULL.

    Only these are grouped and shuffled, so a task's memory doesn't depend on how wide rows are.
    """
    # Hashes pass over NULL, so equal values in different columns need the second part.
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    marks = df.select(F.xxhash64(*df.columns).alias("a"), F.xxhash64(F.lit(1), *df.columns, nulls).alias("b"))
    return marks.distinct().agg(F.count(F.lit(1)).alias("distinct_rows"))


def _rows_in_order(df: DataFrame, arrival: Column | None, key: str) -> DataFrame:
    """``ok``: rows whose rank within their key is the same by arrival as by time; those without an arrival are never in order."""
    if arrival is None:
        return df.sparkSession.range(1).select(F.lit(0).cast("long").alias("ok"))
    has = df.select(key, "timestamp", "sensor_id", arrival.alias("__arr")).filter(F.col("__arr").isNotNull())
    # Both ranks are computed per time chunk plus earlier chunks' counts, so
    # a very busy entity is ranked by many tasks.
    by_arrival = global_rank(has, [key], [F.col("__arr"), F.col("timestamp"), F.col("sensor_id")], "__arr", "__ra")
    ranked = global_rank(by_arrival, [key], [F.col("timestamp"), F.col("sensor_id"), F.col("__arr")], "timestamp", "__rt")
    return ranked.agg(F.count_if(F.col("__ra") == F.col("__rt")).alias("ok"))


def quality_scorecard(df: DataFrame, as_of: dt.datetime, arrival: Column | None = None,
                      key: str = "entity_id") -> DataFrame:
    """Weighted quality score: .25 completeness + .2 accuracy + .2 consistency +
    .15 timeliness + .2 validity, with NULL and duplicate percentages."""
    cols = df.columns
    ncols = len(cols)
    lon, lat = point_lon("location"), point_lat("location")
    nonnull = sum(F.count(F.col(c)) for c in cols)
    g = df.agg(
        F.count(F.lit(1)).alias("n"),
        nonnull.alias("cells"),
        F.count_if((F.col("temperature") >= -10) & (F.col("temperature") <= 50)).alias("a1"),
        F.count_if((F.col("battery_level") >= 0) & (F.col("battery_level") <= 100)).alias("a2"),
        F.count_if((lat >= -90) & (lat <= 90)).alias("a3"),
        F.count_if((lon >= -180) & (lon <= 180)).alias("a4"),
        F.count_if(utc(as_of) - F.col("timestamp") <= F.expr("INTERVAL 30 MINUTES"))
        .alias("fresh"),
        F.count("timestamp").alias("v1"), F.count("sensor_id").alias("v2"), F.count("entity_id").alias("v3"),
        F.count_if(F.col("timestamp").isNull() | F.col("sensor_id").isNull() | F.col("entity_id").isNull())
        .alias("null_keys"),
    ).crossJoin(_distinct_rows(df)).crossJoin(_rows_in_order(df, arrival, key))
    n = F.col("n").cast("double")
    empty = F.col("n") == 0

    def share(c):
        return F.when(empty, 0.0).otherwise(F.col(c) / n)

    completeness = F.when(empty, 0.0).otherwise(F.col("cells") / (n * ncols))
    accuracy = (share("a1") + share("a2") + share("a3") + share("a4")) / 4
    dup = F.when(empty, 0.0).otherwise(1 - F.col("distinct_rows") / n)
    consistency = ((1 - dup) + share("ok")) / 2
    timeliness = share("fresh")
    validity = (share("v1") + share("v2") + share("v3") + F.lit(1.0)) / 4
    score = .25 * completeness + .2 * accuracy + .2 * consistency + .15 * timeliness + .2 * validity
    out = g.select(
        F.col("n").alias("row_count"), completeness.alias("completeness"), accuracy.alias("accuracy"),
        consistency.alias("consistency"), timeliness.alias("timeliness"), validity.alias("validity"),
        score.alias("score"), (100 * (1 - completeness)).alias("null_pct"), (100 * dup).alias("duplicate_pct"),
        F.col("null_keys").alias("null_key_count"))
    empty = F.col("row_count") == 0
    zero = [F.when(empty, F.lit(0.0)).otherwise(F.col(c)).alias(c) for c in
            ["completeness", "accuracy", "consistency", "timeliness", "validity", "score", "null_pct", "duplicate_pct"]]
    return out.select("row_count", *zero, "null_key_count")


def quality_threshold_report(df: DataFrame, as_of: dt.datetime, threshold: float = 0.7,
                             hours: int = 24) -> DataFrame:
    """Rows of the last day, rows under the threshold, share at or above it."""
    r = df.filter(F.col("timestamp") >= utc(as_of - dt.timedelta(hours=hours)))
    g = r.agg(F.count(F.lit(1)).alias("total_rows"),
              F.count_if(F.col("data_quality_score") < threshold).alias("low_quality_rows"),
              F.count_if(F.col("data_quality_score") >= threshold).alias("ok"),
              F.max("timestamp").alias("latest_data"), F.min("timestamp").alias("oldest_data"))
    pct = F.when(F.col("total_rows") > 0,
                 F.round(F.col("ok").cast("decimal(20,0)") * 100 / F.col("total_rows").cast("decimal(20,0)"), 2))
    return g.select("total_rows", "low_quality_rows", pct.cast("decimal(5,2)").alias("quality_percentage"),
                    "latest_data", "oldest_data")


def table_profile(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows, distinct entities, time span; today's quality and anomalies; the last hour's rows."""
    ts = F.col("timestamp")
    end = utc(as_of)
    day0 = utc(dt.datetime(as_of.year, as_of.month, as_of.day))
    hour0 = utc(as_of - dt.timedelta(hours=1))
    today = (ts >= day0) & (ts <= end)
    hour = (ts > hour0) & (ts <= end)
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("entity_id").alias("distinct_entities"),
        F.min(ts).alias("earliest"), F.max(ts).alias("latest"),
        F.count_if(today).alias("today_rows"),
        F.avg(F.when(today, F.col("data_quality_score"))).alias("today_avg_quality"),
        F.count_if(today & (F.col("data_quality_score") < 0.7)).alias("today_low_quality"),
        F.count_if(today & F.col("is_anomaly")).alias("today_anomalies"),
        F.count_if(hour).alias("hour_rows"),
        F.count_if(hour & F.col("is_anomaly")).alias("hour_anomalies"),
    )


# Rules every livestock record must satisfy.
SPECIES = ["cattle", "sheep", "goat", "pig", "horse", "chicken", "other"]
GENDERS = ["male", "female", "unknown"]
HEALTH_STATUSES = ["healthy", "monitoring", "sick", "quarantine", "treatment", "recovered"]


def validate_records(entities: DataFrame) -> DataFrame:
    """Tag each livestock record with the record rules it breaks, in rule order."""
    e = entities.filter(F.col("entity_type") == "livestock")
    m = parse_doc("entity_metadata", ["species", "breed", "gender", "health_status", "age_months", "weight_kg"])
    e = e.withColumn("__m", m)
    mm = F.col("__m")
    age_t, weight_t = mm["age_months"], mm["weight_kg"]
    age, weight = as_double(age_t), as_double(weight_t)
    lon, lat = point_lon("location"), point_lat("location")
    loc_given = F.col("location").isNotNull()

    def ln(c):
        return F.char_length(c)

    checks = [
        ("external_id_length", F.col("external_id").isNull() | (ln(F.col("external_id")) < 1) | (ln(F.col("external_id")) > 100)),
        ("farm_id_length", F.col("farm_id").isNull() | (ln(F.col("farm_id")) < 1) | (ln(F.col("farm_id")) > 100)),
        ("name_length", F.col("name").isNotNull() & (ln(F.col("name")) > 200)),
        ("breed_length", mm["breed"].isNotNull() & (ln(mm["breed"]) > 100)),
        ("species_required", mm["species"].isNull()),
        ("species_enum", mm["species"].isNotNull() & ~mm["species"].isin(*SPECIES)),
        ("gender_enum", mm["gender"].isNotNull() & ~mm["gender"].isin(*GENDERS)),
        ("health_status_enum", mm["health_status"].isNotNull() & ~mm["health_status"].isin(*HEALTH_STATUSES)),
        ("age_range", age_t.isNotNull() & (age.isNull() | (age < 0) | (age > 300))),
        ("weight_range", weight_t.isNotNull() & (weight.isNull() | (weight < 0) | (weight > 2000))),
        ("latitude_range", loc_given & (lat.isNull() | (lat < -90) | (lat > 90))),
        ("longitude_range", loc_given & (lon.isNull() | (lon < -180) | (lon > 180))),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return e.select("*", broken.alias("broken_rules")).drop("__m") \
        .withColumn("is_valid", F.size("broken_rules") == 0)


def fence_errors(boundary: Column, fence_type: Column, buffer: Column, delay: Column) -> Column:
    """Broken fence rules in order; NULL buffer and delay take their valid defaults."""
    bad_vertex = F.exists(boundary, lambda v: v.isNull() | v["lon"].isNull() | v["lat"].isNull() |
                          (v["lon"] < -180) | (v["lon"] > 180) | (v["lat"] < -90) | (v["lat"] > 90))
    rules = [
        ("too_few_points", F.coalesce(F.size(boundary), F.lit(0)) < 3),
        ("coordinate_out_of_range", F.coalesce(bad_vertex, F.lit(False))),
        ("invalid_type", F.coalesce(~fence_type.isin("containment", "exclusion"), F.lit(True))),
        ("buffer_out_of_range", F.coalesce((buffer < 0) | (buffer > 1000), F.lit(False))),
        ("delay_out_of_range", F.coalesce((delay < 0) | (delay > 3600), F.lit(False))),
    ]
    return F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())


def validate_fences(fences: DataFrame) -> DataFrame:
    """One row per fence: whether it is valid and which rules it breaks."""
    errs = fence_errors(F.col("boundary"), F.col("fence_type"), F.col("buffer_zone_meters"),
                        F.col("notification_delay_seconds"))
    return fences.select("fence_id", (F.size(errs) == 0).alias("is_valid"), errs.alias("errors"))


def _rule_rows(df: DataFrame, rules: list[Rule], suite: str) -> DataFrame:
    return check_rows(df, rules, suite).select(F.lit(suite).alias("suite"), "rule_id", "success")


def _const(spark, suite: str, rule_id: str, ok: bool) -> DataFrame:
    return spark.createDataFrame([(suite, rule_id, ok)], "suite string, rule_id string, success boolean")


def run_quality_suites(telemetry: DataFrame, entities: DataFrame, alerts: DataFrame, as_of: dt.datetime,
                       good_rate: float = 0.9) -> DataFrame:
    """Run the telemetry (16 rules), entity (8) and alert (7) suites over whole
    tables. One row per suite with its pass rate and success, and an overall
    row with the share of suites passing, the mean pass rate and advice."""
    spark = telemetry.sparkSession
    tel_rows = [Rule(f"not_null_{c}", c, "not_null") for c in ["timestamp", "sensor_id", "entity_id", "location"]] + [
        Rule("temperature_range", "temperature", "between", -10, 50),
        Rule("battery_range", "battery_level", "between", 0, 100),
        Rule("signal_range", "signal_strength", "between", -120, -30),
        Rule("quality_range", "data_quality_score", "between", 0, 1),
        Rule("heart_rate_range", "metrics", "json_between", 40, 200, key="heart_rate"),
        Rule("activity_range", "metrics", "json_between", 0, 10, key="activity_level"),
        Rule("steps_range", "metrics", "json_between", 0, 50000, key="step_count"),
    ]
    table = check_table(telemetry, entities, as_of)
    tel = _rule_rows(telemetry, tel_rows, "telemetry").unionByName(
        table.filter(F.col("rule_id").isin("t1", "t2", "t3", "t4", "t5"))
        .select(F.lit("telemetry").alias("suite"), "rule_id", "success"))
    ent_rows = [Rule("not_null_id", "id", "not_null"), Rule("not_null_farm_id", "farm_id", "not_null"),
                Rule("not_null_entity_type", "entity_type", "not_null"),
                Rule("not_null_entity_metadata", "entity_metadata", "not_null"),
                Rule("entity_type_set", "entity_type", "in_set", values=["livestock", "aquaculture", "equipment"]),
                Rule("farm_id_pattern", "farm_id", "regex", pattern="^FARM_[A-Z0-9]{6,12}$")]
    recent = entities.withColumn("__old", F.col("created_at") < utc(as_of - dt.timedelta(days=365)))
    ent = _rule_rows(entities, ent_rows, "entities").unionByName(
        recent.agg(F.count_if("__old").alias("n")).select(F.lit("entities").alias("suite"),
                                                           F.lit("created_recently").alias("rule_id"),
                                                           (F.col("n") == 0).alias("success"))).unionByName(
        table.filter(F.col("rule_id") == "t6").select(F.lit("entities").alias("suite"), F.lit("id_unique").alias("rule_id"),
                                                      "success"))
    al_rows = [Rule(f"not_null_{c}", c, "not_null") for c in ["id", "entity_id", "alert_type", "severity"]] + [
        Rule("severity_set", "severity", "in_set", values=["low", "medium", "high", "critical"]),
        Rule("resolved_after_created", "resolved_at", "column_ge", other="alert_timestamp")]
    ts_ok = isinstance(alerts.schema["alert_timestamp"].dataType, T.TimestampType)
    al = _rule_rows(alerts, al_rows, "health_alerts").unionByName(_const(spark, "health_alerts", "created_is_time", ts_ok))
    rules = tel.unionByName(ent).unionByName(al)
    per = rules.groupBy("suite").agg(F.count(F.lit(1)).alias("rules"), F.count_if("success").alias("passed")) \
        .withColumn("pass_rate", F.col("passed") / F.col("rules")) \
        .withColumn("success", F.col("passed") == F.col("rules"))
    overall = per.agg(F.count(F.lit(1)).alias("rules"), F.count_if("success").alias("passed"),
                      F.avg("pass_rate").alias("mean_rate")) \
        .select(F.lit("overall").alias("suite"), "rules", "passed", (F.col("passed") / F.col("rules")).alias("pass_rate"),
                (F.col("passed") == F.col("rules")).alias("success"), "mean_rate")
    advice = F.when(~F.col("success"), "investigate_failed_expectations") \
        .when(F.col("pass_rate") < good_rate, "improve_data_quality")
    overall_advice = F.when(F.col("mean_rate") < good_rate, "improve_data_quality") \
        .when(~F.col("success"), "investigate_failed_expectations")
    return per.select("suite", "rules", "passed", "pass_rate", "success", advice.alias("advice"),
                      F.col("pass_rate").alias("mean_pass_rate")) \
        .unionByName(overall.select("suite", "rules", "passed", "pass_rate", "success", overall_advice.alias("advice"),
                                    F.col("mean_rate").alias("mean_pass_rate")))
