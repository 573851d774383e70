"""Gradient-boosted trees over numeric columns."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_EXAMPLES = 100_000


class BoostedTrees:
    """A binary classifier; with examples of one class only, it always answers that class."""

    def __init__(self, examples: DataFrame, features: list[str], label: str, trees: int = 10, depth: int = 4):
        self.features = VectorAssembler(inputCols=features, outputCol="__features", handleInvalid="keep")
        counts = {r[0]: r[1] for r in examples.groupBy(F.col(label).cast("double")).count().collect()}
        self.constant = float(max(counts, default=0.0)) if len(counts) < 2 else None
        if self.constant is None:
            ready = self.features.transform(examples.select(*features, F.col(label).cast("double").alias("__label"))) \
                .coalesce(max(4, sum(counts.values()) // TASK_EXAMPLES))
            self.model = GBTClassifier(labelCol="__label", featuresCol="__features", maxIter=trees, maxDepth=depth, seed=1).fit(ready)

    def score(self, rows: DataFrame, out: str) -> DataFrame:
        """Add the probability of the positive class as column ``out``."""
        if self.constant is not None:
            return rows.withColumn(out, F.lit(self.constant))
        scored = self.model.transform(self.features.transform(rows))
        return (scored.withColumn(out, vector_to_array("probability")[1])
                .drop("__features", "rawPrediction", "probability", "prediction"))
