"""Streaming ingestion of forms and files with exactly-once semantics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wardlight.operators.cleaning import clean_visits
from wardlight.operators.requests import RequestScorer, deduplicate_forms
from wardlight.session import materialize
from wardlight.sources import deliveries, visit_files
from wardlight.sources.batch_tables import AppendTable
from wardlight.sources.code_book import CodeBook
from wardlight.streaming.runner import start_foreach_batch, start


def score_forms(
    forms_df: DataFrame, scorer: RequestScorer, out: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate and score forms, appending the results to the Parquet table ``scores``.

    Duplicates can arrive arbitrarily late, so the deduplication state has no watermark.
    """
    return append_scores(
        scorer.score(deduplicate_forms(forms_df), ["request_id", "submitted_at"]),
        out,
        interval,
    )


def append_scores(
    scores_df: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of scored forms to the Parquet table ``scores``."""
    return start(
        scores_df.writeStream.format("parquet").option("path", f"{out}/scores"),
        out,
        interval,
    )


def get_ingested_visits_table(spark: SparkSession, out: str) -> AppendTable:
    return AppendTable(spark, f"{out}/visits")


def rejected_files(spark: SparkSession, out: str) -> AppendTable:
    return AppendTable(spark, f"{out}/rejected_files")


def ingest_files(
    files_df: DataFrame, code_book: CodeBook, out: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate by ``file_id``, then append cleaned visits to ``visits`` and invalid files to ``rejected_files``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        new_files_df = deliveries.read_large_files(materialize(batch_df))
        cleaned_df = clean_visits(
            visit_files.raw_visits(new_files_df), code_book, ["file_id"]
        )
        get_ingested_visits_table(spark, out).append(cleaned_df, batch_id)
        rejected_files(spark, out).append(
            visit_files.rejected_files(new_files_df), batch_id
        )

    return start_foreach_batch(
        files_df.dropDuplicates(["file_id"]), write_batch, out, interval
    )
