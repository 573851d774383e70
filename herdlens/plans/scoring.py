"""Model scoring jobs over feature vectors, pictures and the log of predictions."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from herdlens.operators import scoring as SC
from herdlens import schemas
from herdlens.session import scratch_path, use_utc
from herdlens.sources.images import decode_images
from herdlens.sources.tables import Tables, stream_files, table_path
from herdlens.streaming.images import classify_pictures, publish_pictures

log = logging.getLogger(__name__)

PERIOD = (dt.datetime(2024, 3, 4), dt.datetime(2024, 4, 1))


def score_batch(spark: SparkSession, root: str) -> DataFrame:
    """Best class and confidence of every eligible embedding under the 31-class linear model."""
    return SC.score_batch(Tables(spark, root).embeddings, SC.cosine_model(), keep=["vec_id"])


def score_unseen(spark: SparkSession, root: str) -> DataFrame:
    """Scores with each distinct embedding content scored once, and cache hits."""
    path = scratch_path(spark, "scores")
    scored, report = SC.score_with_store(Tables(spark, root).embeddings, SC.cosine_model(), f"scores_{path.rpartition('-')[2]}", path)
    log.info("scores from the store: %s", report)
    return scored


def prepare_images(spark: SparkSession, root: str) -> DataFrame:
    """Every picture made ready for a model (hash, tensor size, pooled features), or why it is set aside."""
    prepared, aside = SC.prepare_images(decode_images(Tables(spark, root).images.select("image_id", "content")))
    return (prepared.select(F.col("origin").alias("image_id"), "pixel_hash", F.size("tensor").alias("tensor_size"), "features")
            .unionByName(aside.select(F.col("origin").alias("image_id"), "reason"), allowMissingColumns=True))


def image_classification(spark: SparkSession, root: str) -> DataFrame:
    """The species of every usable picture, each distinct one classified once."""
    pictures = decode_images(Tables(spark, root).images.select("image_id", "content"))
    log, _, _ = SC.classify_images(pictures, SC.cosine_model())
    return log.withColumnRenamed("origin", "image_id")


def stream_image_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The messages published while pictures arrive as a stream: predictions and failures."""
    use_utc(spark)
    folder = scratch_path(spark, "fish-pictures")
    arriving = stream_files(spark, table_path(root, "images"), schemas.IMAGES)
    publish_pictures(classify_pictures(arriving, SC.cosine_model(dim=3)), folder)
    published = spark.read.parquet(f"{folder}/messages")
    log.info("pictures by topic: %s", {r.topic: r["count"] for r in published.groupBy("topic").count().collect()})
    return (published
            .select("image_id", "topic", "species_id", "confidence", "error"))


def prediction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Totals, trends and counts by species and model of four weeks of predictions."""
    return SC.prediction_stats(Tables(spark, root).predictions, *PERIOD)


def model_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Agreement and confidence of each two species models on the pictures they share."""
    return SC.compare_models(Tables(spark, root).predictions)
