"""Batch scoring of triage forms, and validation checks to run on a model before serving it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardlight.functions import levels
from wardlight.functions.vectors import drop_vector_slots
from wardlight.jobs.evaluate import best_linear_model
from wardlight.jobs.prepare import PreparationConfig
from wardlight.models.logistic import Logistic
from wardlight.models.store import Bundle
from wardlight.operators import metrics, requests
from wardlight.operators.cleaning import (
    clean_visits,
    build_clean_text_exprs,
    clean_visits_keep_unlabelled,
)
from wardlight.operators.preprocessing import Preprocessing
from wardlight.operators.saved_models import apply_models
from wardlight.operators.splitting import stratified_split
from wardlight.operators.weights import LevelCounts, collect_level_counts
from wardlight.schema import FLAGS, OUTCOME_COLUMNS
from wardlight.session import run_in_parallel, materialize_as_parquet
from wardlight.sources import storage
from wardlight.sources.code_book import CodeBook
from wardlight.sources.tables import write_csv, write_table


def _fit_logistic_bundle(
    cleaned_df: DataFrame, counts: LevelCounts, preprocessing: Preprocessing
) -> Bundle:
    """Fit a class-balanced ridge logistic model, which is fast on sparse text and gives smooth probabilities."""
    matrix = preprocessing.transform(preprocessing.flag(cleaned_df))
    return Bundle(
        Logistic.fit_ridge(matrix, counts, assembler=preprocessing.assembler),
        preprocessing,
    )


def fit_bundle(
    visits: DataFrame,
    code_book: CodeBook,
    config: PreparationConfig = PreparationConfig(),
) -> Bundle:
    """Fit the preprocessing and a classifier on all labelled visit records."""
    cleaned_df = materialize_as_parquet(clean_visits(visits, code_book))
    counts, preprocessing = run_in_parallel(
        visits.sparkSession,
        [lambda: collect_level_counts(cleaned_df), lambda: config.fit(cleaned_df)],
    )
    return _fit_logistic_bundle(cleaned_df, counts, preprocessing)


def score_with_bundle(
    forms: DataFrame, bundle: Bundle, code_book: CodeBook
) -> DataFrame:
    """Deduplicate batch or streaming forms and return ``probs`` and ``predicted_level`` for the valid ones."""
    valid_df = requests.validate_forms(
        requests.deduplicate_forms(forms), code_book
    ).filter("accepted")
    return bundle.predict(requests.build_model_inputs(valid_df)).select(
        "request_id", "mental", "predicted_level", "probs"
    )


def publish_scores(scored_df: DataFrame, out: str) -> DataFrame:
    """Publish scored forms as the ``scores`` table and return the written table."""
    with storage.publish(scored_df.sparkSession, out) as version_dir:
        return write_table(scored_df, f"{version_dir}/scores")


def score_forms(
    forms: DataFrame, scorer: requests.RequestScorer, out: str
) -> DataFrame:
    """Score each form with the saved model it requests and publish the results, including rejected forms."""
    return publish_scores(scorer.score(forms).dropDuplicates(["request_id"]), out)


def score_history(
    visits: DataFrame,
    code_book: CodeBook,
    saved_slots: DataFrame,
    saved_models: DataFrame,
    matrix: DataFrame,
    out: str,
) -> DataFrame:
    """Score every raw record with the saved model that performs best on ``matrix`` and publish the results.

    The output is empty if no model is compatible. Nothing is fitted on the records; their labels are only used
    to flag those that were ``under_triaged``.
    """
    preprocessing = Preprocessing.from_slot_table(saved_slots)
    best_model = best_linear_model(saved_models, matrix, preprocessing.width)
    flagged_df = preprocessing.flag(clean_visits_keep_unlabelled(visits, code_book))
    features_df = flagged_df.withColumns(
        {
            "row_id": flagged_df["record_id"],
            "features": preprocessing.structured(flagged_df),
        }
    )
    scored_df = apply_models(
        features_df, [best_model] if best_model else []
    ).selectExpr(
        "row_id AS record_id",
        *("model_name", "artifact_id", "true_level", "probs", "predicted_level"),
        f"{levels.IS_UNDER_TRIAGED} IS TRUE AS under_triaged",
    )
    return publish_scores(scored_df, out)


def check_severe_cases(cases: DataFrame, bundle: Bundle) -> DataFrame:
    """Score hand-written severe cases without refitting, and flag any predicted as less urgent than expected."""
    flagged_df = bundle.preprocessing.flag(
        cases.selectExpr("*", *build_clean_text_exprs())
    )
    level_gaps = bundle.predict(flagged_df).selectExpr(
        "case_id",
        "expected_level",
        *FLAGS,
        "probs",
        "predicted_level",
        "predicted_level - expected_level AS gap",
    )
    return level_gaps.selectExpr("*", f"{levels.verdict('gap')} AS verdict")


def ablate_outcome_features(
    visits: DataFrame, code_book: CodeBook, out: str
) -> DataFrame:
    """Score every record with and without the outcome features, which are known only after the visit.

    Publishes ``predictions`` and a ``comparison`` of both models' metrics on the held-out records.
    """
    spark = visits.sparkSession
    split = stratified_split(
        materialize_as_parquet(clean_visits(visits, code_book)), "record_id"
    )
    preprocessing = Preprocessing.fit(split.train)
    outcome_indices = [
        index
        for index, slot in enumerate(preprocessing.slots)
        if slot.source_column in OUTCOME_COLUMNS
    ]
    variants = {"predicted_full": [], "predicted_at_triage": outcome_indices}
    # Encoding costs far more than dropping vector slots, so both models share the same feature vectors.
    train_matrix, records_df = (
        preprocessing.transform(preprocessing.flag(df))
        for df in (split.train, split.rows)
    )
    exclusions = [*variants.values()]
    models = Logistic.fit_ridge_variants(
        train_matrix, split.train_counts, exclusions, assembler=preprocessing.assembler
    )
    for (column, excluded_slots), model in zip(variants.items(), models, strict=True):
        records_df = (
            model.predict(drop_vector_slots(records_df, excluded_slots))
            .withColumnRenamed("predicted_level", column)
            .drop("probs")
        )
    with storage.publish(spark, out) as version_dir:
        predictions = write_table(
            records_df.select("record_id", "level", "is_test", *variants),
            f"{version_dir}/predictions",
        )
        test_predictions = predictions.filter("is_test").selectExpr(
            "level AS true_level",
            "stack(2, 'full', predicted_full, 'at_triage', predicted_at_triage) AS (features, predicted_level)",
        )
        metrics_df = metrics.summary(test_predictions, ["features"]).select(
            "features", "accuracy", "f1_macro", "under_triaged"
        )
        write_csv(metrics_df, f"{version_dir}/comparison")
    return predictions
