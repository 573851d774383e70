"""Batch model scoring: a caller-supplied linear model over feature vectors,
softmax with the best class and its confidence, scoring each distinct
content once per model version, image preparation and prediction summaries.

Scoring and image resizing run in NumPy on Arrow batches on the executors;
everything else is plain column expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from herdlens.session import cut_lineage, utc
from herdlens.sources.images import small_batches


@dataclass(frozen=True)
class LinearModel:
    """Logit of class c = sum_j x_j * weights[c][j] (no bias)."""
    weights: tuple
    version: str

    @property
    def classes(self) -> int:
        return len(self.weights)

    @property
    def dim(self) -> int:
        return len(self.weights[0])


def cosine_model(classes: int = 31, dim: int = 64, version: str = "linear31-v1") -> LinearModel:
    """The fixed test model: weight[c][j] = cos((c + 1) * (j + 1)), angle in radians."""
    return LinearModel(tuple(tuple(math.cos((c + 1) * (j + 1)) for j in range(dim)) for c in range(classes)), version)


def eligible(vec: Column, dim: int) -> Column:
    """Non-NULL vector of exactly ``dim`` finite, non-NULL values."""
    bad = F.exists(vec, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vec.isNotNull() & (F.size(vec) == dim) & ~bad


def _softmax_scorer(model: LinearModel, vector_col: str, keep: list[str], with_probabilities: bool):
    """Arrow-batch scorer: one matrix product per batch in NumPy."""
    w = np.asarray(model.weights, dtype=np.float64)

    def run(batches):
        for batch in batches:
            vec = batch.column(vector_col)
            n = len(vec)
            flat = vec.flatten().to_numpy(zero_copy_only=False).astype(np.float64) if n else np.zeros(0)
            x = flat.reshape(n, model.dim)
            lg = x @ w.T
            m = lg.max(axis=1, keepdims=True) if n else np.zeros((0, 1))
            ex = np.exp(lg - m)
            probs = ex / ex.sum(axis=1, keepdims=True)
            best = lg.argmax(axis=1) if n else np.zeros(0, dtype=np.int64)
            conf = probs[np.arange(n), best] if n else np.zeros(0)
            cols = [batch.column(c) for c in keep]
            cols += [pa.array(best.astype(np.int32)), pa.array(conf.astype(np.float64)),
                     pa.array([model.version] * n, pa.string())]
            if with_probabilities:
                cols.append(pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * model.classes),
                                                     pa.array(probs.ravel())))
            yield pa.RecordBatch.from_arrays(cols, names=[*keep, "predicted_class", "confidence", "model_version",
                                                          *(["probabilities"] if with_probabilities else [])])
    return run


def score_batch(df: DataFrame, model: LinearModel, vector_col: str = "embedding", keep: list[str] | None = None,
                with_probabilities: bool = False) -> DataFrame:
    """Best class (ties to the smallest), its softmax probability and the model
    version of every eligible vector. Scoring runs as one NumPy matrix product
    per Arrow batch on the executors; results do not depend on batch size."""
    keep = keep or []
    s = df.filter(eligible(F.col(vector_col), model.dim)).select(*keep, vector_col)
    fields = [s.schema[c] for c in keep] + [
        T.StructField("predicted_class", T.IntegerType()), T.StructField("confidence", T.DoubleType()),
        T.StructField("model_version", T.StringType())]
    if with_probabilities:
        fields.append(T.StructField("probabilities", T.ArrayType(T.DoubleType())))
    return s.mapInArrow(_softmax_scorer(model, vector_col, keep, with_probabilities), T.StructType(fields))


def score_unseen(df: DataFrame, model: LinearModel, store: DataFrame | None = None, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Score each distinct content once per model version and reuse results.

    ``store`` holds earlier results keyed by (content_hash, model_version).
    Returns (per-row predictions with ``cache_hit``, new store rows). A row is a
    miss only when it is the first (smallest id) of its content and the store
    lacks that content.
    """
    e = df.filter(eligible(F.col(vector_col), model.dim))
    content = F.sha2(F.to_json(F.col(vector_col)), 256)
    e = e.withColumn("content_hash", content)
    firsts = e.groupBy("content_hash").agg(F.min(id_col).alias("__first"), F.first(vector_col).alias(vector_col))
    if store is not None:
        known = store.filter(F.col("model_version") == model.version).select("content_hash").distinct()
        todo = firsts.join(known, "content_hash", "left_anti")
    else:
        todo = firsts
    fresh = cut_lineage(score_batch(todo, model, vector_col, keep=["content_hash"]))  # used below and by the caller
    results = fresh if store is None else fresh.unionByName(
        store.filter(F.col("model_version") == model.version).select(*fresh.columns))
    seen_before = store.filter(F.col("model_version") == model.version).select("content_hash").distinct() \
        .withColumn("__stored", F.lit(True)) if store is not None else None
    j = e.join(firsts.select("content_hash", "__first"), "content_hash").join(results, "content_hash")
    if seen_before is not None:
        j = j.join(seen_before, "content_hash", "left")
        stored = F.coalesce("__stored", F.lit(False))
    else:
        stored = F.lit(False)
    hit = stored | (F.col(id_col) != F.col("__first"))
    out = j.select(id_col, "predicted_class", "confidence", "model_version", hit.alias("cache_hit"))
    return out, fresh


STORE_BUCKETS = 64


def score_with_store(df: DataFrame, model: LinearModel, table: str, path: str) -> tuple[DataFrame, dict]:
    """``score_unseen`` against a stored table of results, which new results are appended to.

    The catalog table ``table``, kept in ``path``, is bucketed by content hash, so looking
    results up shuffles none of the stored ones. Returns the predictions and the numbers of
    ``hits`` and ``misses`` with the ``hit_rate``.
    """
    spark = df.sparkSession
    store = spark.table(table) if spark.catalog.tableExists(table) else None
    scored, fresh = score_unseen(df, model, store)
    scored = cut_lineage(scored)  # before its misses become hits
    (fresh.write.mode("append").format("parquet").option("path", path).bucketBy(STORE_BUCKETS, "content_hash")
     .sortBy("content_hash").saveAsTable(table))
    return scored, cache_report(scored).first().asDict()


def cache_report(scored: DataFrame) -> DataFrame:
    """Hits, misses and hit rate of a scoring run."""
    return scored.agg(F.count_if("cache_hit").alias("hits"), F.count_if(~F.col("cache_hit")).alias("misses")) \
        .withColumn("hit_rate", F.try_divide(F.col("hits"), F.col("hits") + F.col("misses")))


# Channel statistics of the image normalisation (RGB order).
IMAGE_MEAN = (0.485, 0.456, 0.406)
IMAGE_STD = (0.229, 0.224, 0.225)
MIN_SIDE = 32

PREPARED = T.StructType([
    T.StructField("origin", T.StringType()), T.StructField("pixel_hash", T.StringType()),
    T.StructField("tensor", T.ArrayType(T.FloatType())), T.StructField("features", T.ArrayType(T.DoubleType())),
])
POOL_GRID = 8


def _resize_bilinear(img: np.ndarray, size: int) -> np.ndarray:
    """Bilinear resize of an HxWxC array to size x size (half-pixel centres)."""
    h, w = img.shape[:2]
    ys = np.clip((np.arange(size) + 0.5) * h / size - 0.5, 0, h - 1)
    xs = np.clip((np.arange(size) + 0.5) * w / size - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    wy, wx = (ys - y0)[:, None, None], (xs - x0)[None, :, None]
    a, b = img[y0][:, x0], img[y0][:, x1]
    c, d = img[y1][:, x0], img[y1][:, x1]
    return (a * (1 - wx) + b * wx) * (1 - wy) + (c * (1 - wx) + d * wx) * wy


def _prepare_batches(size: int, keep_tensor: bool):
    import hashlib

    mean = np.array(IMAGE_MEAN, dtype=np.float64)
    std = np.array(IMAGE_STD, dtype=np.float64)
    cell = size // POOL_GRID
    schema = pa.schema([("origin", pa.string()), ("pixel_hash", pa.string()), ("tensor", pa.list_(pa.float32())),
                        ("features", pa.list_(pa.float64()))])

    def run(batches):
        for batch in small_batches(batches):
            images = batch.column("image")
            origin, hashes, tensors, feats = [], [], [], []
            for i in range(len(images)):
                im = images[i].as_py()
                h, w, c = im["height"], im["width"], im["nChannels"]
                arr = np.frombuffer(im["data"], dtype=np.uint8).reshape(h, w, c)
                rgb8 = arr[:, :, [2, 1, 0]] if c >= 3 else np.repeat(arr[:, :, :1], 3, axis=2)
                out = (_resize_bilinear(rgb8.astype(np.float64), size) / 255.0 - mean) / std
                origin.append(im["origin"])
                hashes.append(hashlib.sha256(np.ascontiguousarray(rgb8).tobytes()).hexdigest())
                if keep_tensor:
                    tensors.append(out.transpose(2, 0, 1).astype(np.float32).ravel())
                lum = out.mean(axis=2)[:cell * POOL_GRID, :cell * POOL_GRID]
                feats.append(lum.reshape(POOL_GRID, cell, POOL_GRID, cell).mean(axis=(1, 3)).ravel())
            n = len(origin)
            tensor_len = 3 * size * size if keep_tensor else 0
            flat_t = np.concatenate(tensors) if tensors else np.zeros(0, dtype=np.float32)
            t_arr = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * tensor_len), pa.array(flat_t))
            flat_f = np.concatenate(feats) if feats else np.zeros(0)
            f_arr = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * POOL_GRID * POOL_GRID),
                                             pa.array(flat_f))
            yield pa.RecordBatch.from_arrays([pa.array(origin, pa.string()), pa.array(hashes, pa.string()), t_arr, f_arr],
                                             schema=schema)
    return run


def image_problems(image: Column) -> Column:
    """Why an image (Spark's image-source struct) is set aside, or NULL."""
    expected = image["height"] * image["width"] * image["nChannels"]
    undecodable = image.isNull() | (image["height"] <= 0) | (image["width"] <= 0) | \
        (F.length(image["data"]) != expected) | ~image["nChannels"].isin(1, 3, 4)
    tiny = (image["height"] < MIN_SIDE) | (image["width"] < MIN_SIDE)
    return F.when(undecodable, "undecodable").when(tiny, "too_small")


def prepare_images(images: DataFrame, size: int = 224, keep_tensor: bool = True) -> tuple[DataFrame, DataFrame]:
    """(prepared, set_aside): RGB pixel hash, a normalised CHW tensor and an
    8 x 8 mean-pooled feature vector per usable image; undecodable and tiny
    images set aside with a reason.

    ``images`` has Spark's image-source column ``image`` (BGR byte order).
    """
    tagged = images.withColumn("__why", image_problems(F.col("image")))
    aside = tagged.filter(F.col("__why").isNotNull()).select(F.col("image.origin").alias("origin"),
                                                             F.col("__why").alias("reason"))
    ok = tagged.filter(F.col("__why").isNull()).select("image")
    prepared = ok.mapInArrow(_prepare_batches(size, keep_tensor), PREPARED)
    return prepared, aside


def prediction_stats(predictions: DataFrame, start, end) -> DataFrame:
    """Totals, mean confidence, counts by species and model, and hourly and daily
    trends of a prediction log in ``[start, end)``, in one grouping-sets pass.

    A prediction logged twice counts once. Confidence in percent is read as a share;
    other values outside [0, 1] are left out of the mean.
    """
    share = F.when(F.col("confidence") > 1, F.col("confidence") / 100).otherwise(F.col("confidence"))
    logged = (predictions.where((F.col("created_at") >= utc(start)) & (F.col("created_at") < utc(end)))
              .select("image_id", "model_id", "predicted_species_id", "created_at",
                      F.when(share.between(0, 1), share).alias("confidence")).distinct()
              .select("model_id", "predicted_species_id", "confidence", F.date_trunc("hour", "created_at").alias("hour"),
                      F.to_date("created_at").alias("day")))
    keys = {"total": [], "by_species": ["predicted_species_id"], "by_model": ["model_id"], "hourly": ["hour"], "daily": ["day"]}
    every = ["predicted_species_id", "model_id", "hour", "day"]
    level = F.lit(None)
    for name, kept in keys.items():
        # grouping_id sets the bit of each column that a grouping leaves out.
        bits = sum(1 << (len(every) - 1 - i) for i, column in enumerate(every) if column not in kept)
        level = F.when(F.col("left_out") == bits, name).otherwise(level)
    return (logged.groupingSets(list(keys.values()), *every)
            .agg(F.count("*").alias("predictions"), F.avg("confidence").alias("mean_confidence"), F.grouping_id().alias("left_out"))
            .select(level.alias("level"), *every, "predictions", "mean_confidence"))


def compare_models(predictions: DataFrame) -> DataFrame:
    """How often each two models name the same species for the pictures both have classified.

    Only a model's latest prediction of a picture counts, and only if it names a species.
    """
    latest = (predictions.where("predicted_species_id is not null").groupBy("image_id", "model_id")
              .agg(F.max_by(F.struct("predicted_species_id", "confidence"), F.struct("created_at", "prediction_id")).alias("last"))
              .select("image_id", "model_id", F.col("last.predicted_species_id").alias("species"),
                      F.when(F.col("last.confidence").between(0, 1), F.col("last.confidence")).alias("confidence")))
    a, b = (latest.select("image_id", *[F.col(c).alias(f"{c}_{side}") for c in latest.columns[1:]]) for side in "ab")
    return (a.join(b, "image_id").where("model_id_a < model_id_b")
            .groupBy(F.col("model_id_a").alias("model_a"), F.col("model_id_b").alias("model_b"))
            .agg(F.count("*").alias("image_count"), F.avg((F.col("species_a") == F.col("species_b")).cast("int")).alias("agreement"),
                 F.avg("confidence_a").alias("avg_confidence_a"), F.avg("confidence_b").alias("avg_confidence_b")))


def classify_images(images: DataFrame, model: LinearModel, store: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prepare images, score each distinct pixel content once with ``model``
    over the pooled features, and return (prediction log, set-aside images,
    new store rows). The log has origin, pixel_hash, class, confidence,
    model version and whether the result was reused."""
    prepared, aside = prepare_images(images, keep_tensor=False)
    # Preparation is the expensive step; checkpoint its small output once so
    # the scoring and the join back both read it without recomputing.
    keyed = cut_lineage(prepared.select("origin", "pixel_hash", F.col("features").alias("embedding")))
    firsts = keyed.groupBy("pixel_hash").agg(F.min("origin").alias("__first"), F.first("embedding").alias("embedding"))
    todo = firsts
    if store is not None:
        known = store.filter(F.col("model_version") == model.version).select("pixel_hash").distinct()
        todo = firsts.join(known, "pixel_hash", "left_anti")
    fresh = score_batch(todo, model, keep=["pixel_hash"])
    results = fresh if store is None else fresh.unionByName(
        store.filter(F.col("model_version") == model.version).select(*fresh.columns))
    j = keyed.join(firsts.select("pixel_hash", "__first"), "pixel_hash").join(results, "pixel_hash")
    reused = F.col("origin") != F.col("__first")
    if store is not None:
        stored = store.filter(F.col("model_version") == model.version).select("pixel_hash").distinct() \
            .withColumn("__stored", F.lit(True))
        j = j.join(stored, "pixel_hash", "left")
        reused = reused | F.coalesce("__stored", F.lit(False))
    log = j.select("origin", "pixel_hash", "predicted_class", "confidence", "model_version", reused.alias("cache_hit"))
    return log, aside, fresh
