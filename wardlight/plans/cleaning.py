"""Queries that parse, clean, flag and profile the visit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.functions.sql import literal
from wardlight.jobs import ingest
from wardlight.operators import cleaning, profiles
from wardlight.operators.quantiles import compute_medians
from wardlight.plans.inputs import read_cleaned_records, read_visit_records
from wardlight.schema import FLAGS, FORM_TEXT_COLUMNS, KEY_VITALS
from wardlight.session import new_work_folder
from wardlight.sources.code_book import read_code_book
from wardlight.sources.tables import read_table, table_path
from wardlight.streaming.runner import replay_as_batches


def parse_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse measurements as numbers, accepting decimal commas and padding; invalid values become null."""
    return read_visit_records(spark, data_dir).selectExpr(
        "record_id", *cleaning.build_parse_exprs()
    )


def recode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categorical codes to labels, with defaults for unknown codes."""
    return read_visit_records(spark, data_dir).selectExpr(
        "record_id", *cleaning.build_recode_exprs(read_code_book(spark, data_dir))
    )


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each record's complaint and diagnosis and strip symbols."""
    return read_visit_records(spark, data_dir).selectExpr(
        "record_id", *cleaning.build_clean_text_exprs()
    )


def clean_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of parsed, recoded, labelled visits used for all feature engineering."""
    visits = read_visit_records(spark, data_dir)
    code_book = read_code_book(spark, data_dir)
    return ingest.publish_clean_visits(
        visits, code_book, new_work_folder(spark, "clean-visits")
    )


def label_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records dropped per site because the expert level is missing or invalid."""
    return profiles.count_label_losses(read_table(spark, data_dir, "ed_visits"))


def measurement_gaps_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing measurements per site and compare site medians with the global imputation median."""
    return profiles.profile_missing_measurements(read_visit_records(spark, data_dir))


def merge_visit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full history into a stored table batch by batch and return the latest record per visit."""
    output_dir = new_work_folder(spark, "current-visits")
    for batch_df in replay_as_batches(spark, table_path(data_dir, "ed_visits")):
        ingest.upsert_corrections(batch_df, output_dir)
    return ingest.current_visits_table(spark, output_dir).read()


def fill_vitals_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing key vital signs of labelled records with exact medians; ``filled`` counts the imputed values."""
    vitals_df = cleaning.filter_labelled(
        read_visit_records(spark, data_dir)
    ).selectExpr("record_id", *cleaning.build_parse_exprs(KEY_VITALS))
    medians = compute_medians(vitals_df, KEY_VITALS)
    impute_exprs = (
        f"coalesce({vital}, {literal(medians.get(vital))}) AS {vital}"
        for vital in KEY_VITALS
    )
    imputed_count_sql = " + ".join(
        ["0", *(f"INT({vital} IS NULL)" for vital in medians)]
    )
    return vitals_df.selectExpr(
        "record_id", *impute_exprs, f"{imputed_count_sql} AS filled"
    )


def clinical_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six clinical flags used in training for every labelled record."""
    return cleaning.with_training_flags(read_cleaned_records(spark, data_dir)).select(
        "record_id", "level", *FLAGS
    )


def flag_prevalence_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flag's prevalence per expert level, as a sanity check that the flags track urgency."""
    return profiles.compute_flag_prevalence(clinical_flags(spark, data_dir))


def flag_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure training/serving skew by cross-tabulating training and triage form flags for the same patients."""
    return profiles.crosstab_flag_rules(
        cleaning.with_training_flags(
            read_cleaned_records(spark, data_dir, *FORM_TEXT_COLUMNS)
        )
    )


def approx_measurement_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the imputation medians in a single scan, with a relative rank error of at most 0.001."""
    return profiles.approximate_medians(read_visit_records(spark, data_dir))


def approx_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality (one-hot width) of the cleaned text columns, per site and overall."""
    return profiles.approximate_text_counts(read_visit_records(spark, data_dir))
