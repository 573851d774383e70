import datetime as dt

from herdlens import schemas

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def telemetry_rows(spark, rows):
    """rows: dicts with any telemetry columns; the rest are NULL."""
    cols = [f.name for f in schemas.TELEMETRY.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schemas.TELEMETRY)


def entity_rows(spark, rows):
    cols = [f.name for f in schemas.ENTITIES.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.ENTITIES)


def table(spark, schema, rows):
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)
