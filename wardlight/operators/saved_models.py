"""Resolve the latest usable version of each saved linear model and apply it to a feature matrix."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from wardlight.errors import TableTooLargeError
from wardlight.functions.sql import literals
from wardlight.functions.vectors import (
    as_arrow_compatible,
    from_matrix,
    softmax,
    to_matrix,
)
from wardlight.operators.joins import fits_broadcast
from wardlight.schema import LEVELS
from wardlight.session import materialize, ship_package

log = logging.getLogger(__name__)

# Keys under which a bundle may store its model, in order of preference.
MODEL_KEYS = ("model", "classifier")


def resolve_latest_models(saved_models: DataFrame) -> DataFrame:
    """Return the latest usable artifact per model name, with its entry's ``weights``, ``bias`` and ``width``."""
    is_usable = f"""size(e.weights) = {len(LEVELS)} AND size(e.bias) = {len(LEVELS)}
        AND forall(e.weights, row -> size(row) >= 1 AND size(row) = size(get(e.weights, 0)))"""
    preference = f"coalesce(nullif(array_position(array{MODEL_KEYS}, e.entry_key), 0), {len(MODEL_KEYS) + 1})"
    entry_no = f"""array_min(transform(entries, (e, i) ->
        IF({is_usable}, struct({preference} AS preference, i + 1 AS entry_no), NULL))).entry_no"""
    recency = "IF(entry_no IS NOT NULL, struct(saved_at, artifact_id), NULL)"
    return (
        saved_models.selectExpr("*", f"{entry_no} AS entry_no")
        .groupBy("model_name")
        .agg(
            expr("count(*) AS versions"),
            expr(
                f"max_by(struct(artifact_id, entry_no, entries[entry_no - 1] AS entry), {recency}) AS newest"
            ),
        )
        .selectExpr(
            "model_name",
            "versions",
            "newest IS NOT NULL AS usable",
            "newest.artifact_id",
            "newest.entry_no",
            "newest.entry.entry_key",
            "array_size(newest.entry.weights[0]) AS width",
            "newest.entry.weights",
            "newest.entry.bias",
        )
    )


@dataclass(frozen=True)
class SavedModel:
    name: str
    artifact_id: int
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return self.weights.shape[1]

    def scores(self, transposed_features: np.ndarray) -> np.ndarray:
        """Compute one score per row and level from the first ``width`` slots of a transposed feature matrix.

        Terms are summed in slot order, so a row's score does not depend on which batch it is in.
        """
        total = np.zeros((len(LEVELS), transposed_features.shape[1]))
        for slot in range(self.width):
            total += self.weights[:, slot, None] * transposed_features[slot]
        return total.T + self.bias


@dataclass(frozen=True)
class ModelSelection:
    """The ``models`` compatible with a feature matrix, and a map of ``skipped`` model names to reasons."""

    models: list[SavedModel]
    skipped: dict[str, str]


def select_models(saved_models: DataFrame, feature_width: int) -> ModelSelection:
    """Load the latest usable version of each model, skipping any that have none or exceed ``feature_width``."""
    latest_df = materialize(resolve_latest_models(saved_models))
    if not fits_broadcast(latest_df):
        raise TableTooLargeError(
            "the newest saved models are too large to apply together; select some by name"
        )
    models, skipped = [], {}
    for row in sorted(latest_df.collect(), key=lambda row: row.model_name):
        if not row.usable:
            skipped[row.model_name] = "no saved version holds a usable model"
        elif row.width > feature_width:
            skipped[row.model_name] = (
                f"expects {row.width} features, but there are {feature_width}"
            )
        else:
            models.append(
                SavedModel(
                    row.model_name,
                    row.artifact_id,
                    np.array(row.weights),
                    np.array(row.bias),
                )
            )
    for name, reason in skipped.items():
        log.warning("skipping model %s: %s", name, reason)
    return ModelSelection(models, skipped)


def apply_models(features_df: DataFrame, models: Sequence[SavedModel]) -> DataFrame:
    """Score all models in a single scan, returning ``probs`` and ``predicted_level`` per model and input row."""
    ship_package(features_df.sparkSession)
    outputs_per_model = len(LEVELS) + 1

    @arrow_udf("array<double>")
    def predict(features: pa.Array) -> pa.Array:
        transposed_features = np.ascontiguousarray(to_matrix(features).T)
        outputs = np.empty((len(features), len(models), outputs_per_model))
        for model_index, model in enumerate(models):
            scores = model.scores(transposed_features)
            outputs[:, model_index] = np.column_stack(
                [scores.argmax(axis=1) + 1, softmax(scores)]
            )
        return from_matrix(outputs.reshape(len(features), -1))

    model_structs = ", ".join(
        f"struct({literals([model.name, model.artifact_id, model.width])})"
        for model in models
    )
    metadata_sql = f"CAST(array({model_structs}) AS ARRAY<STRUCT<model_name: STRING, artifact_id: BIGINT, width: INT>>)"
    return (
        features_df.select(
            "row_id",
            "level",
            predict(as_arrow_compatible(features_df)).alias("outputs"),
        )
        .selectExpr("*", f"posexplode({metadata_sql}) AS (number, model)")
        .selectExpr(
            "model.*",
            "row_id",
            "level AS true_level",
            f"slice(outputs, number * {outputs_per_model} + 2, {len(LEVELS)}) AS probs",
            f"INT(outputs[number * {outputs_per_model}]) AS predicted_level",
        )
    )
