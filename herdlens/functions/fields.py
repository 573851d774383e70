"""Field extraction from the JSON and text columns of the raw tables.

JSON documents are parsed once per row into a struct of text fields; each
field is then converted with ``try_cast``, so a quoted number counts as a
number, while missing keys, JSON null and other text become NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Metric keys that collars, boluses, water probes and trackers report.
METRIC_KEYS = [
    "heart_rate", "activity_level", "step_count", "rumination_time", "lying_time", "eating_time",
    "humidity", "air_pressure", "gps_accuracy", "firmware_version", "body_temperature", "rumen_ph",
    "dissolved_oxygen", "ph_level", "turbidity_ntu", "engine_hours", "fuel_level",
]

# Keys of an entity's metadata document.
METADATA_KEYS = [
    "species", "breed", "gender", "age_months", "weight_kg", "health_status", "birth_date",
    "tank_id", "water_type", "stocking_density", "fish_species_id",
]

POINT_PATTERN = r"^POINT\(\s*([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s+([-+]?[0-9]*\.?[0-9]+(?:[eE][-+]?[0-9]+)?)\s*\)$"


def text_struct(keys: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(k, T.StringType(), True) for k in keys])


CORRUPT_FIELD = "__corrupt"


def parse_doc(col: Column | str, keys: Iterable[str], keep_corrupt: bool = False) -> Column:
    """Parse a JSON object into a struct of text fields (NULL fields for malformed text).

    With ``keep_corrupt`` the struct also has ``__corrupt``, holding the raw text
    when it is not a JSON object (truncated, an array, a bare value).
    """
    c = F.col(col) if isinstance(col, str) else col
    if not keep_corrupt:
        return F.from_json(c, text_struct(keys))
    return F.from_json(c, text_struct([*keys, CORRUPT_FIELD]),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_object(text: Column, doc: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else; ``doc`` is it parsed with ``keep_corrupt``."""
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(r"^\s*\{") & doc[CORRUPT_FIELD].isNull() & alone, F.lit(False))


def json_kind(text: Column, key: str) -> Column:
    """The type of one field of a JSON object (STRING, OBJECT<...>, ...); NULL if it is absent."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{key}", "variant"))


def as_double(text: Column) -> Column:
    """Text to double; non-numeric text (also ``12d`` or ``0x1p3``), NaN and infinities become NULL."""
    d = F.when(~text.rlike("[dDfFxX]"), text.try_cast("double"))
    return F.when(F.isnan(d) | (F.abs(d) == float("inf")), F.lit(None).cast("double")).otherwise(d)


def as_long(text: Column) -> Column:
    """Text to a whole number, NULL unless it is numeric."""
    d = as_double(text)
    return F.when(d == F.floor(d), d.try_cast("long"))


def json_double(col: Column | str, key: str) -> Column:
    """One numeric field of a JSON object column."""
    return as_double(parse_doc(col, [key])[key])


def point_lon(location: Column | str) -> Column:
    c = F.col(location) if isinstance(location, str) else location
    return F.regexp_extract(c, POINT_PATTERN, 1).try_cast("double")


def point_lat(location: Column | str) -> Column:
    c = F.col(location) if isinstance(location, str) else location
    return F.regexp_extract(c, POINT_PATTERN, 2).try_cast("double")


def with_metrics(df, keys: Iterable[str], source: str = "metrics", prefix: str = ""):
    """Add numeric metric columns (doubles) parsed from one JSON column, in one parse."""
    keys = list(keys)
    doc = "__doc"
    out = df.withColumn(doc, parse_doc(source, keys))
    for k in keys:
        out = out.withColumn(prefix + k, as_double(F.col(doc)[k]))
    return out.drop(doc)


def with_metadata(df, source: str = "entity_metadata"):
    """Add the livestock and aquaculture metadata fields as typed columns."""
    doc = "__meta"
    m = F.col(doc)
    return (
        df.withColumn(doc, parse_doc(source, METADATA_KEYS))
        .withColumn("species", m["species"])
        .withColumn("breed", m["breed"])
        .withColumn("gender", m["gender"])
        .withColumn("health_status", m["health_status"])
        .withColumn("age_months", as_double(m["age_months"]))
        .withColumn("weight_kg", as_double(m["weight_kg"]))
        .withColumn("birth_date", m["birth_date"].try_cast("date"))
        .withColumn("tank_id", m["tank_id"])
        .withColumn("water_type", m["water_type"])
        .withColumn("stocking_density", as_double(m["stocking_density"]))
        .drop(doc)
    )


def band(value: Column, bands: list[tuple[Column, object]], otherwise: object) -> Column:
    """First matching (condition, result) wins; NULL comparisons fall to ``otherwise``."""
    expr = None
    for cond, result in bands:
        expr = F.when(cond, result) if expr is None else expr.when(cond, result)
    return expr.otherwise(otherwise)


def between(c: Column, lo: float, hi: float) -> Column:
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def dec(x: float | str, scale: int = 4) -> Column:
    """Exact decimal literal, so sums of band weights land exactly on cut-offs."""
    return F.lit(x).cast(f"decimal(12,{scale})")
