"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from herdlens.llm.samples import bounded_sample, part_of

BUCKETS = 1 << 15
TEXTS_AT_ONCE = 1_000
UNKNOWN = "und"
MIN_SCORE = 0.5
LETTER = regex.compile(r"\p{L}")

# Follow-the-regularised-leader: step size, its offset, and the elastic net's two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
EPOCHS = 3
CALIBRATION_PARTS = 4


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (BUCKETS, languages)
    idf: np.ndarray
    temperature: float


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed buckets and counts of a text's runs of one to three characters, in lower case."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32) * np.uint32(0x9E3779B1)
    two = codes[:-1] * np.uint32(31) + codes[1:]
    three = two[:-1] * np.uint32(31) + codes[2:]
    buckets = np.concatenate([codes, two ^ np.uint32(0x5BD1E995), three ^ np.uint32(0x27D4EB2F)])
    counts = np.bincount((buckets * np.uint32(0x85EBCA6B)) >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


def tf_idf(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = counts * idf[found]
    return values / (np.linalg.norm(values) or 1.0)


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_size: int = 4_000) -> LanguageModel:
    """Learn languages from labelled texts.

    Document frequencies cover all labelled texts; the weights are fitted on a sample
    of about ``sample_size`` of them, of which a quarter sets the temperature. Rows
    without text or label teach nothing. Without any labelled text the model knows no
    language, and with one language it always answers that.
    """
    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    frequency = np.zeros(BUCKETS)
    for bucket, n in (rows.select("text").mapInArrow(_bucket_frequencies, "bucket int, n long")
                      .groupBy("bucket").agg(F.sum("n")).collect()):
        frequency[bucket] = n
    languages = sorted(r[0] for r in rows.select("lang").distinct().collect())
    sample = bounded_sample(rows, F.col("text"), sample_size)
    examples = (sample.select("text", "lang", (part_of(F.col("text"), CALIBRATION_PARTS) == 0).alias("held"))
                .mapInArrow(_examples, "lang string, held boolean, buckets array<int>, counts array<int>").collect())
    idf = np.log((frequency.max(initial=0) + 1) / (frequency + 1)) + 1
    data = [(languages.index(r.lang), r.held, np.array(r.buckets, np.int64), np.array(r.counts, float)) for r in examples if r.buckets]
    data = [(label, held, found, tf_idf(found, counts, idf)) for label, held, found, counts in data]
    weights = fit([(label, found, x) for label, held, found, x in data if not held], len(languages))
    scores = [(label, x @ weights[found]) for label, held, found, x in data if held]
    return LanguageModel(languages, weights.astype(np.float32), idf, calibrate(scores))


def fit(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int) -> np.ndarray:
    """Multinomial FTRL-proximal over (label, features, values): sparse weights."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    order = np.random.default_rng(1)
    for _ in range(EPOCHS):
        for at in order.permutation(len(examples)):
            label, found, x = examples[at]
            zs, ns = z[found], n[found]
            w = weights(zs, ns)
            error = softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            grown = ns + gradient**2
            z[found] = zs + gradient - (np.sqrt(grown) - np.sqrt(ns)) / ALPHA * w
            n[found] = grown
    return weights(z, n)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(initial=-np.inf))
    return e / e.sum()


def calibrate(scores: list[tuple[int, np.ndarray]]) -> float:
    """The temperature under which held-out scores give the likeliest labels."""
    def loss(temperature: float) -> float:
        return -sum(np.log(max(softmax(s / temperature)[label], 1e-12)) for label, s in scores)
    return float(min(np.geomspace(0.05, 5, 60), key=loss)) if scores else 1.0


def language_of(model: LanguageModel) -> Callable[[Column | str], Column]:
    """A column function: the language of a text and its calibrated probability, as ``lang`` and ``score``.

    Texts that are NULL or hold no letter are ``und`` with a score of 0.
    """
    def judge(text: str | None) -> tuple[str, float]:
        if not model.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0
        found, counts = gram_counts(text)
        chances = softmax(tf_idf(found, counts, model.idf) @ model.weights[found] / model.temperature)
        best = int(chances.argmax())
        return model.languages[best], min(1.0, float(chances[best]))

    @F.pandas_udf("lang string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(judge, texts)), columns=["lang", "score"])

    return language


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text: ``id``, ``lang``, ``score``. Rows map one to one."""
    return (docs.select(F.col(id_col).alias("id"), language_of(model)(text_col).alias("found"))
            .select("id", "found.lang", "found.score"))


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in one of the model's languages, with all their columns; ``und`` and unsure ones go."""
    return docs.where(language_of(model)(text_col)["score"] >= min_score)


def parts(batches: Iterator[pa.RecordBatch], size: int = TEXTS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, size):
            yield batch.slice(start, size)


def _bucket_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of this task each bucket occurs."""
    total = np.zeros(BUCKETS, np.int64)
    for part in parts(batches):
        for text in part.column(0).to_pylist():
            total[gram_counts(text)[0]] += 1
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(total[found])], ["bucket", "n"])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in parts(batches, 100):
        grams = [gram_counts(text) for text in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [part.column("lang"), part.column("held"), *[pa.array([g[k] for g in grams], pa.list_(pa.int32())) for k in (0, 1)]],
            ["lang", "held", "buckets", "counts"])
