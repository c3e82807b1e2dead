"""Queries on triage forms and on the saved models that score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.flags import FORM_RULES
from wardlight.functions.vectors import get_vector_width
from wardlight.jobs import families, serve
from wardlight.operators import categories, requests, saved_models
from wardlight.operators.imputation import impute_mean_and_mode
from wardlight.operators.preprocessing import Preprocessing
from wardlight.plans.inputs import (
    read_cleaned_records,
    create_model_store,
    train_and_reload_bundle,
    load_saved_scorer,
    read_visit_records,
)
from wardlight.schema import FORM_CATEGORICAL_COLUMNS, FORM_NUMERIC_COLUMNS
from wardlight.session import materialize, new_work_folder
from wardlight.sources import storage
from wardlight.sources.code_book import read_code_book
from wardlight.sources.tables import read_table


def _read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.deduplicate_forms(
        read_table(spark, data_dir, "triage_requests", spread=True)
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each form against the allowed values and ranges, listing every invalid field."""
    validated_df = requests.validate_forms(
        _read_forms(spark, data_dir), read_code_book(spark, data_dir)
    )
    return validated_df.select("request_id", "accepted", "bad_fields")


def request_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six clinical flags for each form using ``FORM_RULES``."""
    return _read_forms(spark, data_dir).selectExpr("request_id", *FORM_RULES.columns())


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each form in the fixed 32-column serving schema and write a JSON preview to a work directory."""
    records_df = requests.build_serving_records(
        _read_forms(spark, data_dir), read_code_book(spark, data_dir)
    )
    storage.write_bytes(
        spark,
        f"{new_work_folder(spark, 'records')}/preview.json",
        requests.build_json_preview(records_df).encode(),
    )
    return records_df


def impute_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing form values with the mean for numeric columns and the mode for categorical columns."""
    forms_df = materialize(
        _read_forms(spark, data_dir).select(
            "request_id", *FORM_CATEGORICAL_COLUMNS, *FORM_NUMERIC_COLUMNS
        )
    )
    return impute_mean_and_mode(
        forms_df, FORM_NUMERIC_COLUMNS, FORM_CATEGORICAL_COLUMNS
    )


def one_hot_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each form's categorical fields using the training categories, and count its ``unseen`` values."""
    one_hot_blocks = categories.fit_one_hot(
        read_cleaned_records(spark, data_dir), FORM_CATEGORICAL_COLUMNS
    )
    return categories.apply_one_hot(
        _read_forms(spark, data_dir), one_hot_blocks
    ).select("request_id", "encoded", "unseen")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature vector that saved models expect for each form, using the latest saved preprocessing."""
    preprocessing = Preprocessing.from_slot_table(
        read_table(spark, data_dir, "saved_slots")
    )
    inputs_df = requests.build_model_inputs(_read_forms(spark, data_dir))
    return inputs_df.select(
        "request_id", preprocessing.structured(inputs_df).alias("features")
    )


def resolve_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable model for each name, with its bundle entry and expected feature count."""
    return saved_models.resolve_latest_models(
        read_table(spark, data_dir, "saved_models")
    ).drop("weights", "bias")


def apply_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the feature matrix with every compatible saved model; models with fewer features use the leading slots."""
    matrix_df = read_table(spark, data_dir, "feature_rows")
    num_features = get_vector_width(matrix_df)
    selection = saved_models.select_models(
        read_table(spark, data_dir, "saved_models"), num_features
    )
    return saved_models.apply_models(matrix_df, selection.models).selectExpr(
        "model_name",
        "row_id",
        "true_level",
        f"width < {num_features} AS truncated",
        "probs",
        "predicted_level",
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each form with its requested saved model, returning the level and action or a rejection reason."""
    forms_df = read_table(spark, data_dir, "triage_requests", spread=True)
    return serve.score_forms(
        forms_df, load_saved_scorer(spark, data_dir), new_work_folder(spark, "scores")
    )


def score_requests_with_chosen_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload the model families, then return each form's interpreted prediction from its requested family or a rejection reason."""
    store = create_model_store(spark)
    preprocessing = Preprocessing.from_slot_table(
        read_table(spark, data_dir, "saved_slots")
    )
    matrix_df = read_table(spark, data_dir, "feature_rows", spread=True)
    families.train_families(
        matrix_df, preprocessing, store, new_work_folder(spark, "families")
    )
    forms_df = read_table(spark, data_dir, "triage_requests", spread=True)
    scorer = families.FamilyScorer.load(store, read_code_book(spark, data_dir))
    return serve.publish_scores(
        scorer.score(forms_df), new_work_folder(spark, "scores")
    )


def score_visits_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full visit history, including unreviewed records, with the best saved model."""
    saved_tables = (
        read_table(spark, data_dir, name)
        for name in ("saved_slots", "saved_models", "feature_rows")
    )
    visits_df = read_visit_records(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    return serve.score_history(
        visits_df, code_book, *saved_tables, new_work_folder(spark, "history")
    )


def train_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bundle on the visit records, save and reload it, then score the valid forms."""
    forms_df = read_table(spark, data_dir, "triage_requests", spread=True)
    scored_df = serve.score_with_bundle(
        forms_df,
        train_and_reload_bundle(spark, data_dir),
        read_code_book(spark, data_dir),
    )
    return serve.publish_scores(scored_df, new_work_folder(spark, "scores"))


def critical_case_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the hand-written critical cases with a newly trained model and flag every under-triaged case."""
    bundle = serve.fit_bundle(
        read_visit_records(spark, data_dir), read_code_book(spark, data_dir)
    )
    return serve.check_severe_cases(
        read_table(spark, data_dir, "critical_cases"), bundle
    )
