"""The common classifier interface, plus an adapter and training helpers for Spark ML models."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlight.errors import NoUsableRowsError
from wardlight.functions.levels import argmax_level
from wardlight.functions.sql import map_lookup
from wardlight.functions.vectors import as_vector
from wardlight.operators.weights import (
    LevelCounts,
    compute_balanced_weights,
    with_weights,
)
from wardlight.schema import LEVELS
from wardlight.session import materialize
from wardlight.sources import storage

log = logging.getLogger(__name__)

# Safety limit for fits that never converge; linear fits normally reach their tolerance much earlier.
MAX_ITERATIONS = 10_000
MAX_ROWS_PER_TASK = 250_000
_MIN_ROWS_PER_TASK = 5000


class Classifier(ABC):
    """A fitted model that takes a ``features`` column of dimension ``width``."""

    kind: ClassVar[str]

    @property
    @abstractmethod
    def width(self) -> int: ...

    @abstractmethod
    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Add ``probs``: one probability per level, summing to 1."""

    @abstractmethod
    def save(self, spark: SparkSession, folder: str) -> None: ...

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, folder: str) -> Self: ...

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``probs`` and the most probable level as ``predicted_level``."""
        return self.with_probabilities(df).selectExpr(
            "*", f"{argmax_level('probs')} AS predicted_level"
        )


def build_training_df(df: DataFrame, level_counts: LevelCounts) -> DataFrame:
    """Return ``features``, a class-balancing ``weight`` and a ``label`` that indexes the observed levels from 0."""
    if not level_counts:
        raise NoUsableRowsError("there are no training rows")
    label_by_level = {
        level: float(index) for index, level in enumerate(sorted(level_counts))
    }
    label_metadata = {
        "ml_attr": {"type": "nominal", "num_vals": max(2, len(label_by_level))}
    }
    label = expr(map_lookup("level", label_by_level, "DOUBLE")).alias(
        "label", metadata=label_metadata
    )
    return with_weights(df, compute_balanced_weights(level_counts)).select(
        as_vector(df), "weight", label
    )


def repartition_for_training(df: DataFrame, level_counts: LevelCounts) -> DataFrame:
    """Repartition evenly based on the row count, and truncate the lineage so that it is not serialized for each of
    the hundreds of jobs that a linear fit runs.
    """
    row_count = sum(level_counts.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        2,
        min(parallelism, row_count // _MIN_ROWS_PER_TASK),
        row_count // MAX_ROWS_PER_TASK,
    )
    return materialize(df.repartition(num_partitions))


def fit_linear(estimator: Estimator, training_df: DataFrame) -> Model:
    """Fit an iterative estimator, logging a warning if it reaches the iteration limit before converging."""
    model = estimator.fit(training_df)
    if model.hasSummary:
        summary = model.summary() if callable(model.summary) else model.summary
        if summary.totalIterations >= estimator.getMaxIter():
            log.warning(
                "%s did not converge in %d iterations",
                type(estimator).__name__,
                estimator.getMaxIter(),
            )
    return model


@dataclass(frozen=True)
class SparkMlClassifier(Classifier):
    """A Spark ML model fitted on ``build_training_df`` output. Its classes are the ``levels`` seen in training."""

    model_class: ClassVar[type]
    model: Model
    levels: Sequence[int]

    @property
    def width(self) -> int:
        return self.model.numFeatures

    def with_probabilities(
        self, df: DataFrame, features_col: str = "features"
    ) -> DataFrame:
        column_params = {
            self.model.featuresCol: "_vector",
            self.model.probabilityCol: "_classes",
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        scored_df = self.model.transform(
            df.withColumn("_vector", as_vector(df, features_col)), column_params
        )
        prob_exprs = (
            f"_classes[{self.levels.index(level)}]" if level in self.levels else "0D"
            for level in LEVELS
        )
        return (
            scored_df.withColumn("_classes", vector_to_array("_classes"))
            .selectExpr("*", f"array({', '.join(prob_exprs)}) AS probs")
            .drop("_vector", "_classes")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.model.write().session(spark).save(f"{folder}/fitted")
        storage.write_json(spark, f"{folder}/levels.json", list(self.levels))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        model = cls.model_class.read().session(spark).load(f"{folder}/fitted")
        return cls(model, storage.read_json(spark, f"{folder}/levels.json"))
