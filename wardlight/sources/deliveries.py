"""Read a folder of delivered export files, of any size, into the rows that ``visit_files`` parses."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardlight.operators.joins import lookup_join
from wardlight.session import materialize, ship_package
from wardlight.sources import storage
from wardlight.sources.tables import collect_bounded
from wardlight.sources.visit_files import LINES_PER_RUN

MAX_WHOLE_FILE_BYTES = 64 << 20
MAX_FILES_PER_BATCH = 100_000

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_FILE_ID_EXPR = "xxhash64(_metadata.file_path) AS file_id"
_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")


def _select_whole_files(binary_files_df: DataFrame) -> DataFrame:
    """Select file name, length and content from a ``binaryFile`` source, with a ``file_id`` hashed from the path."""
    return binary_files_df.selectExpr(
        _FILE_ID_EXPR, "_metadata.file_name", "length", "content"
    )


def read_folder(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read all files under ``folder`` recursively, raising if the folder is missing.

    Each file becomes one row. A file too large for one task is instead read in parallel as one row per chunk,
    identified by ``piece``. Every chunk starts with the header, and ``file_is_utf8`` applies to the whole file.
    """
    files_df = spark.read.load(
        storage.require_path(spark, folder), "binaryFile", recursiveFileLookup=True
    )
    small_df = _select_whole_files(
        files_df.filter(col("length") <= max_whole_file_bytes)
    )
    if files_df.filter(col("length") > max_whole_file_bytes).isEmpty():
        return small_df
    lines_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return _union_with_chunks(
        small_df, lines_df.filter(col("_metadata.file_size") > max_whole_file_bytes)
    )


def watch_folder(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Stream new files. Those too large for one task have a ``large_path`` and no content; see ``read_large_files``."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": MAX_FILES_PER_BATCH}
    files_df = spark.readStream.load(
        storage.require_path(spark, folder),
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        **options,
    )
    large_df = files_df.filter(col("length") > max_whole_file_bytes).selectExpr(
        _FILE_ID_EXPR, "path AS large_path"
    )
    return _select_whole_files(
        files_df.filter(col("length") <= max_whole_file_bytes)
    ).unionByName(large_df, allowMissingColumns=True)


def read_large_files(batch_df: DataFrame) -> DataFrame:
    """Replace each ``large_path`` row in a micro-batch with the chunks of that file."""
    if "large_path" not in batch_df.columns:
        return batch_df
    small_df = batch_df.filter("large_path IS NULL").drop("large_path")
    large_files = collect_bounded(
        batch_df.select("large_path").dropna(), MAX_FILES_PER_BATCH, "a batch of files"
    )
    paths = [_GLOB_CHARACTERS.sub(r"\\\g<0>", row.large_path) for row in large_files]
    return (
        _union_with_chunks(
            small_df, batch_df.sparkSession.read.text(paths, lineSep="\n")
        )
        if paths
        else small_df
    )


def _union_with_chunks(whole_files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    return whole_files_df.withColumn("piece", lit(0)).unionByName(
        _split_into_chunks(lines_df), allowMissingColumns=True
    )


def _split_into_chunks(lines_df: DataFrame) -> DataFrame:
    """Chunk files in two scans: the first finds each file's header and encoding, the second joins them to its chunks."""
    ship_package(lines_df.sparkSession)
    chunks_df = (
        lines_df.filter(r"value NOT IN ('', '\r')")
        .selectExpr(
            _FILE_ID_EXPR,
            "_metadata.file_name",
            "_metadata.file_block_start",
            "CAST(value AS BINARY) AS line",
        )
        .mapInArrow(
            _concat_lines_into_chunks,
            "file_id bigint, file_name string, piece bigint, first_line binary, body binary",
        )
    )
    file_metadata_df = chunks_df.groupBy("file_id").agg(
        expr("bool_and(is_valid_utf8(CAST(body AS STRING))) AS file_is_utf8"),
        expr("min(piece) AS first_piece"),
        expr("min_by(first_line, piece) AS header_line"),
    )
    content_expr = (
        "IF(piece = first_piece, body, concat(header_line, X'0A', body)) AS content"
    )
    return lookup_join(
        chunks_df, materialize(file_metadata_df), ["file_id"]
    ).selectExpr(
        "file_id",
        "file_name",
        "piece",
        "file_is_utf8",
        "BIGINT(length(body)) AS length",
        content_expr,
    )


def _concat_lines_into_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive lines into chunks, numbered from the start offset of their file split."""
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (file_id, file_name, offset), split_rows in groupby(rows, lambda row: row[:3]):
        for chunk_id, lines in enumerate(
            batched((row[3] for row in split_rows), LINES_PER_RUN), start=offset
        ):
            metadata = {
                "file_id": file_id,
                "file_name": file_name,
                "piece": chunk_id,
                "first_line": lines[0],
            }
            yield pa.RecordBatch.from_pylist(
                [metadata | {"body": b"\n".join([*lines, b""])}]
            )
