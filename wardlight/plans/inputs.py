"""Input loaders shared by several query modules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.jobs.serve import fit_bundle
from wardlight.models.store import Bundle, ModelStore
from wardlight.operators.cleaning import clean_visits
from wardlight.operators.requests import RequestScorer
from wardlight.session import new_work_folder
from wardlight.sources.code_book import read_code_book
from wardlight.sources.tables import read_table


def read_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_files", spread=True)


def read_visit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ed_visits", spread=True)


def read_cleaned_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the cleaned, labelled records, left unmaterialized so that queries benefit from column pruning."""
    return clean_visits(
        read_visit_records(spark, data_dir),
        read_code_book(spark, data_dir),
        ["record_id", *extra_columns],
    )


def load_saved_scorer(spark: SparkSession, data_dir: str) -> RequestScorer:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("saved_slots", "saved_models", "code_labels")
    )
    return RequestScorer.load(*tables)


def create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, new_work_folder(spark, "models"))


def train_and_reload_bundle(spark: SparkSession, data_dir: str) -> Bundle:
    """Fit the preprocessing and model on the visit records, save the bundle and return the reloaded copy."""
    store = create_model_store(spark)
    store.save(
        "triage",
        fit_bundle(
            read_visit_records(spark, data_dir), read_code_book(spark, data_dir)
        ),
    )
    return store.load("triage")
