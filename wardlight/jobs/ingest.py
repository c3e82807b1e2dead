"""Visit ingestion jobs: load raw files, publish the cleaned table and maintain the latest record per visit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlight.operators.cleaning import clean_visits
from wardlight.operators.ordering import get_latest_records
from wardlight.schema import RAW_COLUMNS, RECORD_PRECEDENCE
from wardlight.session import run_in_parallel
from wardlight.sources import storage, visit_files
from wardlight.sources.batch_tables import KeyedTable
from wardlight.sources.code_book import CodeBook
from wardlight.sources.tables import require_non_empty, write_table


def ingest_files(files_df: DataFrame, out: str) -> DataFrame:
    """Publish raw records from the input files as ``visits``, and ``rejected_files`` with rejection reasons."""
    spark = files_df.sparkSession
    with storage.publish(spark, out) as version_dir:
        visits_df, _ = run_in_parallel(
            spark,
            [
                lambda: write_table(
                    visit_files.raw_visits(files_df), f"{version_dir}/visits"
                ),
                lambda: visit_files.rejected_files(files_df).write.parquet(
                    f"{version_dir}/rejected_files"
                ),
            ],
        )
    return visits_df


def publish_clean_visits(
    visits_df: DataFrame, code_book: CodeBook, out: str
) -> DataFrame:
    """Publish the cleaned, labelled ``visits``. If the result is empty, raise and keep the previous version."""
    cleaned_df = clean_visits(
        visits_df,
        code_book,
        [name for name in ("record_id", "file_id") if name in visits_df.columns],
    )
    with storage.publish(visits_df.sparkSession, out) as version_dir:
        return require_non_empty(
            write_table(cleaned_df, f"{version_dir}/visits"),
            "no visit has a valid expert level",
        )


def current_visits_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table maintained by ``upsert_corrections``, with one row per ``visit_id``."""
    return KeyedTable(
        spark, f"{base_dir}/current_visits", ["visit_id"], RECORD_PRECEDENCE
    )


def unidentified_records_table(spark: SparkSession, base_dir: str) -> KeyedTable:
    """Return the table of records that ``upsert_corrections`` quarantined for having a null ``visit_id``."""
    return KeyedTable(spark, f"{base_dir}/unidentified_records", ["record_id"])


def upsert_corrections(records_df: DataFrame, base_dir: str) -> None:
    """Upsert a batch of new, re-sent and late-arriving records.

    Precedence within a visit depends only on the records, so the upsert is idempotent and order-independent.
    """
    spark = records_df.sparkSession
    updates_df = records_df.select(
        "visit_id", "record_id", "site_id", "updated_at", *RAW_COLUMNS
    )
    latest_df = get_latest_records(
        updates_df.filter("visit_id IS NOT NULL"), ["visit_id"], RECORD_PRECEDENCE
    )
    unidentified_df = updates_df.filter("visit_id IS NULL").select(
        "record_id", "site_id", "updated_at"
    )
    run_in_parallel(
        spark,
        [
            lambda: current_visits_table(spark, base_dir).upsert(latest_df),
            lambda: unidentified_records_table(spark, base_dir).upsert(unidentified_df),
        ],
    )
