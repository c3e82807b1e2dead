"""Streaming sources and shared helpers for starting streaming queries."""

from __future__ import annotations

import math
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wardlight.session import new_work_folder
from wardlight.sources import storage
from wardlight.sources.batch_tables import KeyedTable

REPLAY_BATCHES = 3

# Read schemas for the streaming sources; input files may contain extra columns.
REQUEST_SCHEMA = """request_id bigint, site_id bigint, submitted_at timestamp, model_name string,
    ed_group string, sex string, age int, patients_per_hour int, arrival_mode string, injury string,
    chief_complain string, mental string, pain string, nrs_pain int, sbp int, dbp int, hr int, rr int,
    bt double, saturation int, diagnosis string"""
FILE_SCHEMA = "file_id bigint, file_name string, content binary"
RECORD_SCHEMA = (
    "record_id bigint, visit_id bigint, updated_at timestamp, ktas_expert string"
)
OUTPUT_SCHEMA = """record_id bigint, model_name string, scored_at timestamp, true_level int,
    probs array<double>, raw_label int"""
TRIAL_SCHEMA = """trial_id bigint, search_id bigint, trial_no int, model_name string, started_at timestamp,
    params struct<learning_rate: double, max_depth: int, num_leaves: int, min_child: int, subsample: double,
                  colsample: double, gamma: double, reg_alpha: double, reg_lambda: double>,
    f1_macro double, run_seconds double"""


def start(writer: DataStreamWriter, out: str, interval: str | None) -> StreamingQuery:
    """Start a streaming query that checkpoints under ``out``, so a restart resumes where it left off.

    The query triggers every ``interval``. Without an interval, it processes all available input and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{out}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    updates_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    out: str,
    interval: str | None,
) -> StreamingQuery:
    """Start an update-mode query that calls ``write_batch`` with each micro-batch and its batch id.

    Spark commits streaming state as the batch is consumed, so ``write_batch`` must consume all of it exactly once.
    """
    return start(
        updates_df.writeStream.outputMode("update").foreachBatch(write_batch),
        out,
        interval,
    )


def upsert_stream(
    updates_df: DataFrame, table: KeyedTable, out: str, interval: str | None
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation into a table."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_batch_id():
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return start_foreach_batch(updates_df, upsert_batch, out, interval)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(storage.require_path(spark, folder))


def _ensure_min_files(
    spark: SparkSession, path: str, min_files: int, schema: str | None = None
) -> tuple[str, DataFrame]:
    """Return a Parquet table's path and DataFrame, using a split copy in row order if it has fewer than ``min_files`` files."""
    df = spark.read.load(storage.require_path(spark, path), "parquet", schema)
    if len(df.inputFiles()) >= min_files:
        return path, df
    copy_path = new_work_folder(spark, "replay")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / min_files)).parquet(
        copy_path
    )
    return copy_path, spark.read.schema(df.schema).parquet(copy_path)


def replay_as_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches, for backfilling a streaming job."""
    folder, df = _ensure_min_files(spark, path, num_batches, schema)
    return read_parquet_stream(
        spark, folder, schema, math.ceil(len(df.inputFiles()) / num_batches)
    )


def replay_as_batches(
    spark: SparkSession, path: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a stored table into several DataFrames, for backfilling an incremental batch job."""
    _, df = _ensure_min_files(spark, path, num_batches)
    files = sorted(map(unquote, df.inputFiles()))
    files_per_batch = math.ceil(len(files) / num_batches)
    return [
        spark.read.schema(df.schema).parquet(*files[i : i + files_per_batch])
        for i in range(0, len(files), files_per_batch)
    ]
