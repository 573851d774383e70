"""Batch readers: one Parquet table per name under a root folder, read with its
declared schema so column pruning and filter pushdown reach the scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from herdlens import schemas
from herdlens.session import use_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    use_utc(spark)
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy accessor: ``Tables(spark, root).telemetry`` reads on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def stream_files(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of rows from Parquet files, with the declared schema.

    ``path`` is a folder or a single file; a single file is matched by an
    exact glob, since a file stream source lists a folder.
    """
    if path.endswith(".parquet") and "*" not in path and "[" not in path:
        head, _, name = path.rpartition("/")
        path = f"{head}/[{name[0]}]{name[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
