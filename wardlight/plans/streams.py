"""Queries that backfill a streaming job from a stored table and return the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs.serve import score_with_bundle
from wardlight.plans.inputs import train_and_reload_bundle, load_saved_scorer
from wardlight.session import new_work_folder
from wardlight.sources.code_book import read_code_book
from wardlight.sources.tables import table_path
from wardlight.streaming import intake, monitors, runner

_SCHEMAS = {
    "triage_requests": runner.REQUEST_SCHEMA,
    "visit_files": runner.FILE_SCHEMA,
    "ed_visits": runner.RECORD_SCHEMA,
    "model_outputs": runner.OUTPUT_SCHEMA,
    "search_trials": runner.TRIAL_SCHEMA,
}


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return runner.replay_as_stream(spark, table_path(data_dir, table), _SCHEMAS[table])


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed forms, producing one result per form regardless of duplicate or late arrivals."""
    forms_df = _replay_table(spark, data_dir, "triage_requests")
    output_dir = new_work_folder(spark, "scoring")
    intake.score_forms(
        forms_df, load_saved_scorer(spark, data_dir), output_dir
    ).awaitTermination()
    return spark.read.parquet(f"{output_dir}/scores")


def stream_score_with_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid form once as it arrives, using a bundle trained on the visit records."""
    forms_df = _replay_table(spark, data_dir, "triage_requests")
    output_dir = new_work_folder(spark, "scoring")
    scored_df = score_with_bundle(
        forms_df,
        train_and_reload_bundle(spark, data_dir),
        read_code_book(spark, data_dir),
    )
    intake.append_scores(scored_df, output_dir).awaitTermination()
    return spark.read.parquet(f"{output_dir}/scores")


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest visit files as they arrive and return the cleaned, labelled visits from all of them."""
    files_df = _replay_table(spark, data_dir, "visit_files")
    output_dir = new_work_folder(spark, "intake")
    intake.ingest_files(
        files_df, read_code_book(spark, data_dir), output_dir
    ).awaitTermination()
    return intake.get_ingested_visits_table(spark, output_dir).read()


def stream_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update class counts and weights as new visits and level corrections arrive."""
    output_dir = new_work_folder(spark, "class-weights")
    monitors.track_class_weights(
        _replay_table(spark, data_dir, "ed_visits"), output_dir
    ).awaitTermination()
    return monitors.class_weights_table(spark, output_dir).read()


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running confusion matrix and headline metrics for each model."""
    output_dir = new_work_folder(spark, "model-metrics")
    monitors.track_model_metrics(
        _replay_table(spark, data_dir, "model_outputs"), output_dir
    ).awaitTermination()
    return monitors.model_metrics_table(spark, output_dir).read()


def stream_daily_under_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dangerous under-triage per model and day, counting late rows under their event date."""
    output_dir = new_work_folder(spark, "daily-under-triage")
    monitors.track_daily_under_triage(
        _replay_table(spark, data_dir, "model_outputs"), output_dir
    ).awaitTermination()
    return monitors.daily_under_triage_table(spark, output_dir).read()


def stream_best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the best trial so far for each hyperparameter search."""
    output_dir = new_work_folder(spark, "best-trials")
    monitors.track_best_trials(
        _replay_table(spark, data_dir, "search_trials"), output_dir
    ).awaitTermination()
    return monitors.best_trials_table(spark, output_dir).read()
