"""Live classification of fish pictures: predictions out, unusable pictures aside."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdlens.operators.scoring import IMAGE_MEAN, IMAGE_STD, LinearModel, image_problems
from herdlens.sources.images import decode_images, small_batches

PREDICTIONS_TOPIC = "fish-predictions"
FAILURES_TOPIC = "fish-images-dlq"
CONSUMER_GROUP = "fish-image-classifier"


def classify_pictures(images: DataFrame, model: LinearModel) -> DataFrame:
    """One message for each picture, streamed or stored: its species, or why it is set aside.

    The model sees the normalised mean of each colour channel. Failed messages keep
    their content and name the consumer group and the time. Key: ``image_id``.
    """
    weights = np.asarray(model.weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            species, confidence = [], []
            for data, error in zip(batch.column("data"), batch.column("error")):
                if error.is_valid:
                    species.append(None)
                    confidence.append(None)
                    continue
                means = np.frombuffer(data.as_py(), np.uint8).reshape(-1, 3)[:, ::-1].mean(axis=0)
                logits = weights @ ((means / 255 - IMAGE_MEAN) / IMAGE_STD)
                species.append(int(logits.argmax()))
                confidence.append(float(1 / np.exp(logits - logits.max()).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("image_id"), batch.column("error"), batch.column("content"),
                 pa.array(species, pa.int32()), pa.array(confidence, pa.float64())],
                ["image_id", "error", "content", "species_id", "confidence"])

    error = image_problems(F.col("image"))
    checked = decode_images(images.select("image_id", "content")).select("image_id", error.alias("error"), F.when(error.isNotNull(), F.col("content")).alias("content"),
                                           F.col("image.data").alias("data"))
    failed = F.col("error").isNotNull()
    return (checked.mapInArrow(predict, "image_id string, error string, content binary, species_id int, confidence double")
            .select("image_id", F.when(failed, FAILURES_TOPIC).otherwise(PREDICTIONS_TOPIC).alias("topic"),
                    "species_id", "confidence", "error", "content", F.lit(model.version).alias("model_version"),
                    F.when(failed, F.lit(CONSUMER_GROUP)).alias("consumer_group"), F.current_timestamp().alias("processed_at")))


def publish_pictures(messages: DataFrame, folder: str) -> None:
    """Write a stream of classified pictures to one table for each topic, until its input ends.

    A stopped run resumes from its checkpoint and neither loses nor repeats a message.
    """
    (messages.writeStream.format("parquet").partitionBy("topic").option("path", f"{folder}/messages")
     .option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start().awaitTermination())
