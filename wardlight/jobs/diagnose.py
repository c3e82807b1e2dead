"""Diagnostic jobs for models and their preprocessing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlight.errors import MissingInputError
from wardlight.functions import levels
from wardlight.jobs.evaluate import UNREADABLE, checked_width, score_stored_models
from wardlight.models.store import ModelStore
from wardlight.operators import metrics
from wardlight.operators.duplicate_slots import (
    duplicates_among,
    slot_originals,
    without_slots,
)
from wardlight.operators.preprocessing import audit_slot_routing
from wardlight.operators.saved_models import apply_models, select_models
from wardlight.schema import LEVELS
from wardlight.session import run_in_parallel, materialize
from wardlight.sources import storage
from wardlight.sources.tables import read_input, require_columns, write_csv_per_model


def diagnose_linear_models(
    saved_models_df: DataFrame, features_df: DataFrame, out: str
) -> DataFrame:
    """Drop duplicate feature slots, then diagnose the latest usable linear model for each model name."""
    width = checked_width(features_df)
    dropped_slots = duplicates_among(slot_originals(features_df))
    selection = select_models(saved_models_df, width - len(dropped_slots))
    scored_df = apply_models(
        without_slots(features_df, dropped_slots, width), selection.models
    )
    return _diagnose(scored_df, dropped_slots, selection.skipped, out)


def diagnose_stored_models(
    store: ModelStore, features_df: DataFrame, out: str, repair_width: bool = False
) -> DataFrame:
    """Load and diagnose every model in the store.

    Set ``repair_width`` if the feature vectors are too wide: duplicate slots are dropped and the vectors are
    truncated to each model's expected width. Otherwise, models with a mismatched width are skipped.
    """
    dropped_slots = []
    if repair_width:
        width = checked_width(features_df)
        dropped_slots = duplicates_among(slot_originals(features_df))
        features_df = without_slots(features_df, dropped_slots, width)
    scoring_result = score_stored_models(store, features_df, cut_surplus=repair_width)
    return _diagnose(scoring_result.rows, dropped_slots, scoring_result.skipped, out)


def _diagnose(
    scored_df: DataFrame,
    dropped_slots: Sequence[int],
    skipped_models: Mapping[str, str],
    out: str,
) -> DataFrame:
    """Return prediction counts per model and true level, with mean probabilities for severe levels.

    Publishes ``dropped_slots.json``, ``skipped.json`` and, per model, the ``confusion`` matrix with
    dangerous misclassifications flagged and the classification ``report``.
    """
    spark = scored_df.sparkSession
    probability_sums = (
        expr(f"sum(probs[{level - 1}]) AS sum_{level}") for level in LEVELS
    )
    confusion_df = materialize(
        scored_df.groupBy("model_name", "true_level", "predicted_level").agg(
            expr("count(*) AS n"), *probability_sums
        )
    )
    summary_df = materialize(metrics.summary(confusion_df, ["model_name"], "n"))
    with storage.publish(spark, out) as version_dir:
        run_in_parallel(
            spark,
            [
                lambda: storage.write_json(
                    spark, f"{version_dir}/dropped_slots.json", dropped_slots
                ),
                lambda: storage.write_json(
                    spark, f"{version_dir}/skipped.json", skipped_models
                ),
                lambda: write_csv_per_model(
                    metrics.explode_confusion_cells(summary_df, ["model_name"]),
                    f"{version_dir}/confusion",
                ),
                lambda: write_csv_per_model(
                    metrics.build_classification_report(summary_df, ["model_name"]),
                    f"{version_dir}/report",
                ),
            ],
        )
    count_exprs = ", ".join(
        f"sum(IF(predicted_level = {level}, n, 0))" for level in LEVELS
    )
    mean_exprs = ", ".join(f"sum(sum_{level}) / sum(n)" for level in LEVELS)
    return confusion_df.groupBy("model_name", "true_level").agg(
        expr("sum(n) AS n"),
        expr(f"array({count_exprs}) AS predicted_counts"),
        expr(f"sum(IF({levels.IS_UNDER_TRIAGED}, n, 0)) AS under_triaged"),
        expr(f"IF({levels.IS_SEVERE}, array({mean_exprs}), NULL) AS mean_probs"),
    )


def audit_routing(spark: SparkSession, path: str) -> DataFrame:
    """Audit slot routing for a saved preprocessing artifact, a job output containing one, or a slots table."""
    try:
        slots_df = read_input(spark, path, "slots", "preprocessing/slots")
        return audit_slot_routing(
            require_columns(
                slots_df, ["prep_id", "slot", "block", "source_column"], "it"
            )
        )
    except UNREADABLE as error:
        raise MissingInputError(
            f"the preprocessing at {path} cannot be loaded: {error}"
        ) from error
