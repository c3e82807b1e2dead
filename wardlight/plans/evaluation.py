"""Queries that evaluate models from their logged outputs or by scoring the prepared feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs import diagnose, evaluate, train
from wardlight.operators import metrics, predictions, under_triage
from wardlight.operators.splitting import stratified_split
from wardlight.plans.cleaning import clinical_flags
from wardlight.plans.inputs import create_model_store
from wardlight.schema import LEVELS
from wardlight.session import new_work_folder
from wardlight.sources.code_book import read_code_book
from wardlight.sources.tables import read_table

_MODEL_GROUP_KEYS = ["model_name"]
_OUTPUT_KEYS = ("record_id", "model_name", "scored_at")
_AGREEMENT_METRICS = ("n", "accuracy", "f1_weighted", "kappa", "under_triaged")


def _read_evaluable_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.filter_evaluable(read_table(spark, data_dir, "model_outputs"))


def _compute_model_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.summary(_read_evaluable_outputs(spark, data_dir), _MODEL_GROUP_KEYS)


def predicted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged output, whether probabilities or a class label, to a level from 1 to 5."""
    outputs_df = predictions.with_predicted_level(
        read_table(spark, data_dir, "model_outputs")
    )
    return outputs_df.select(*_OUTPUT_KEYS, "basis", "predicted_level", "confidence")


def interpret_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction with its clinical title, explanation and action band."""
    valid_df = predicted_levels(spark, data_dir).filter("predicted_level IS NOT NULL")
    return predictions.with_interpretation(
        valid_df.select(*_OUTPUT_KEYS, "predicted_level"),
        read_code_book(spark, data_dir),
    )


def export_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's predictions and probabilities to CSV and read them back."""
    return evaluate.export_predictions(
        _read_evaluable_outputs(spark, data_dir), new_work_folder(spark, "predictions")
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's 25 confusion cells as counts and shares of the true level, marking dangerous errors."""
    return metrics.explode_confusion_cells(
        metrics.compute_confusion_matrices(
            _read_evaluable_outputs(spark, data_dir), _MODEL_GROUP_KEYS
        ),
        _MODEL_GROUP_KEYS,
    ).drop("support")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 per model and level, with accuracy and macro and weighted averages."""
    return evaluate.export_reports(
        _compute_model_summaries(spark, data_dir), new_work_folder(spark, "reports")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by weighted F1 on their logged outputs, including the other summary metrics."""
    return evaluate.export_comparison(
        _compute_model_summaries(spark, data_dir), new_work_folder(spark, "comparison")
    )


def metrics_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each model's nested metrics to a JSON document and read them back."""
    documents_df = evaluate.export_documents(
        _compute_model_summaries(spark, data_dir), new_work_folder(spark, "documents")
    )
    return metrics.convert_document_maps_to_lists(documents_df)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin probability calibration curve for each model and level."""
    return metrics.compute_calibration(
        _read_evaluable_outputs(spark, data_dir), _MODEL_GROUP_KEYS
    )


def severe_case_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean predicted probability per level for patients whose true level is severe."""
    mean_prob_exprs = (
        f"mean_probs[{level - 1}] AS mean_prob_{level}" for level in LEVELS
    )
    return metrics.compute_severe_confidence(
        _read_evaluable_outputs(spark, data_dir), _MODEL_GROUP_KEYS
    ).selectExpr("* EXCEPT (mean_probs)", *mean_prob_exprs)


def triage_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's distribution of differences between predicted and true levels."""
    return metrics.compute_gap_distribution(
        _read_evaluable_outputs(spark, data_dir), _MODEL_GROUP_KEYS
    )


def under_triage_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List severe patients that a model rated as low urgency, with visit details for clinical review."""
    return under_triage.find_missed_cases(
        _read_evaluable_outputs(spark, data_dir),
        read_table(spark, data_dir, "ed_visits"),
    )


def observed_confusion_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confusion matrix per site and model, restricted to the levels observed there."""
    summary_df = under_triage.summarize_by_site(
        _read_evaluable_outputs(spark, data_dir),
        read_table(spark, data_dir, "ed_visits"),
    )
    return metrics.explode_observed_cells(summary_df, ["site_id", "model_name"])


def model_ranking_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models within each site, including their under-triage counts."""
    summary_df = under_triage.summarize_by_site(
        _read_evaluable_outputs(spark, data_dir),
        read_table(spark, data_dir, "ed_visits"),
    )
    return metrics.rank_models(
        summary_df.select("site_id", "model_name", *_AGREEMENT_METRICS), ["site_id"]
    )


def models_versus_nurses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the triage nurses on the same patients, using the expert level as ground truth."""
    summary_df = under_triage.summarize_by_rater(
        _read_evaluable_outputs(spark, data_dir),
        read_table(spark, data_dir, "ed_visits"),
    )
    return summary_df.select("model_name", "rater", *_AGREEMENT_METRICS)


def under_triage_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's under-triage rate for severe patients with and without each clinical flag."""
    return under_triage.compute_miss_rates_by_flag(
        _read_evaluable_outputs(spark, data_dir), clinical_flags(spark, data_dir)
    )


def under_triage_by_complaint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank complaints by descending under-triage count for each model."""
    return under_triage.rank_complaints_by_misses(
        _read_evaluable_outputs(spark, data_dir),
        read_table(spark, data_dir, "ed_visits"),
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved models on the feature matrix, write their evaluation files and return the ranking."""
    models_df = read_table(spark, data_dir, "saved_models")
    features_df = read_table(spark, data_dir, "feature_rows")
    return evaluate.compare_linear_models(
        models_df, features_df, new_work_folder(spark, "comparison")
    ).select(
        "model_name",
        "artifact_id",
        "n",
        "accuracy",
        "f1_weighted",
        "kappa",
        "place",
        "prediction_seconds",
    )


def diagnose_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each saved model's predictions by true level after dropping duplicate feature slots."""
    models_df = read_table(spark, data_dir, "saved_models")
    features_df = read_table(spark, data_dir, "feature_rows")
    return diagnose.diagnose_linear_models(
        models_df, features_df, new_work_folder(spark, "diagnosis")
    )


def diagnose_boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees, reload them from the model store and break down test set predictions by true level."""
    split = stratified_split(read_table(spark, data_dir, "feature_rows"))
    store = create_model_store(spark)
    train.boost_until_stalled(split, train.MID_RANGE_SETTINGS, store)
    return diagnose.diagnose_stored_models(
        store, split.test, new_work_folder(spark, "diagnosis")
    )
