"""Read and write WARC files as DataFrames of chunks, so no record has to fit in memory.

For both reads and writes, payloads are split into rows keyed by ``record_id`` and ``chunk_no``. Tasks open files
through ``pyarrow.fs``, so any file system it supports can be used, such as HDFS, S3 or a shared mount.
"""

from __future__ import annotations

import gzip
import io
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardlight.llm import warc_format
from wardlight.llm.columns import NULL_ID_SENTINEL, text_or_empty
from wardlight.operators.joins import salted_lookup_join
from wardlight.session import ship_package, materialize_as_parquet
from wardlight.sources import storage
from wardlight.sources.tables import write_table

CHUNK_BYTES = 64 << 10
FILE_BYTES = 256 << 20
BATCH_BYTES = 4 << 20
BATCH_ROWS = 2000

PAGE_ID_FIELD = "WARC-Page-ID"
# Standard WARC profile for a revisit record whose payload is already stored.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_MAGIC = b"\x1f\x8b"

_FILES_SCHEMA = pa.schema(
    {"path": pa.string(), "records": pa.int64(), "length": pa.int64()}
)
_CHUNKS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "is_last": pa.bool_(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)


def page_chunks(
    pages: DataFrame, revisit_from_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert each row of ``page_id``, ``url`` and ``html`` into the chunks of a WARC record.

    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest ``page_id``
    becomes a response record, and the others become revisit records that refer to it and have one empty chunk.
    Null ids sort last, and ties are broken by record id.

    Null HTML is treated as an empty payload, and long payloads span multiple chunks. Rows that match on all three
    columns form a single record; other columns are ignored. Empty input produces no chunks.
    """
    payload = text_or_empty("html").cast("binary")
    records_df = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    records_df = records_df.withColumn(
        "record_id", _uuid_urn(to_json(struct("page_id", "url", "content")))
    )
    sort_key = struct(
        coalesce(col("page_id").cast("long"), lit(NULL_ID_SENTINEL)), "record_id", "url"
    ).alias("rank")
    digests_df = materialize_as_parquet(
        records_df.where(length("payload") >= revisit_from_bytes).select(
            "content", "record_id", sort_key
        )
    )
    duplicates_df = (
        digests_df.groupBy("content")
        .agg(F.min("rank").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    revisits_df = (
        salted_lookup_join(digests_df, duplicates_df, ["content"], "inner")
        .where("record_id != first.record_id")
        .selectExpr(
            "record_id", "first.record_id AS refers_to", "first.url AS refers_to_url"
        )
        .distinct()
    )
    warc_records_df = records_df.join(revisits_df, "record_id", "left").selectExpr(
        "* EXCEPT (payload, content)",
        "length(payload) AS payload_bytes",
        "unhex(sha1(payload)) AS sha1",
        "if(refers_to IS NULL, payload, X'') AS body",
    )
    chunk_no_expr = f"explode(sequence(0, CAST(greatest(length(body) - 1, 0) DIV {chunk_bytes} AS INT))) AS chunk_no"
    data_expr = f"substring(body, chunk_no * {chunk_bytes} + 1, {chunk_bytes}) AS data"
    return warc_records_df.selectExpr("*", chunk_no_expr).selectExpr(
        "* EXCEPT (body)", data_expr
    )


def _uuid_urn(name: Column) -> Column:
    """Return a name-based (version 3) UUID formatted as a URN."""
    return regexp_replace(
        md5(name), "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Stream ``page_chunks`` output to ``.warc.gz`` files in a new version of ``folder`` and return the manifest.

    Each file is written to a temporary path and renamed when complete. Its content depends only on the partition
    id, so a task retried after an executor loss overwrites its files with identical ones.
    """
    spark = chunks.sparkSession
    ship_package(spark)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with storage.publish(spark, folder) as version_dir:
        write_partition = partial(
            _write_files, storage.qualify_path(spark, version_dir), date, file_bytes
        )
        sorted_df = chunks.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
        return write_table(
            sorted_df.mapInArrow(write_partition, from_arrow_schema(_FILES_SCHEMA)),
            f"{version_dir}/manifest",
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``length`` of each archive in ``folder``, or in its latest version if versioned."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(storage.resolve_latest_version(spark, folder)).select(
        "path", "length"
    )


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the plain or gzipped archives listed in the ``path`` column into a DataFrame of chunks.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are cumulative up to the end of each chunk. The last
    chunk of a record also includes its header ``fields``. A corrupt file fails the job with ``CorruptArchiveError``.
    """
    ship_package(files.sparkSession)
    paths_df = files.select("path").repartition(max(files.count(), 1))
    return paths_df.mapInArrow(
        partial(_read_files, chunk_bytes), from_arrow_schema(_CHUNKS_SCHEMA)
    )


def record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record in ``read_chunks`` output, with the length and digest of the full payload as read.

    A revisit record takes these values from the original record, whose page id is ``refers_to``. They are null if
    the original is not in ``chunks``. ``intact`` indicates whether the digest matches the one declared in the header.
    """
    records_df = materialize_as_parquet(
        chunks.where("is_last").selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS BIGINT) AS page_id",
            "fields['warc-type'] AS record_type",
            "fields['warc-target-uri'] AS url",
            "fields['warc-refers-to'] AS original_id",
            "fields['warc-payload-digest'] AS declared_digest",
            "chunk_no + 1 AS chunks",
            "record_id",
            "payload_bytes",
            "payload_digest",
        )
    )
    non_revisits_df = records_df.where("NOT record_type <=> 'revisit'")
    payload_info = F.min(
        struct(col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    ).alias("found")
    originals_df = (
        non_revisits_df.groupBy(col("record_id").alias("original_id"))
        .agg(payload_info)
        .select("original_id", "found.*")
    )
    revisits_df = records_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_df = salted_lookup_join(
        revisits_df, originals_df.where("original_id IS NOT NULL"), ["original_id"]
    )
    return non_revisits_df.unionByName(
        resolved_df, allowMissingColumns=True
    ).selectExpr(
        *(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
            "record_id",
            "url",
            "chunks",
        ),
        "upper(declared_digest) = concat('SHA1:', payload_digest) AS intact",
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, output_dir = _resolve_filesystem(folder)
    rows = (
        row
        for batch in batches
        for i in range(0, len(batch), 64)
        for row in batch[i : i + 64].to_pylist()
    )
    records = (chunks for _, chunks in groupby(rows, itemgetter("record_id")))
    for file_no, first_record in zip(count(), records):
        file_name = f"part-{TaskContext.get().partitionId():06d}-{file_no:04d}.warc.gz"
        num_records = 0
        temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}.open"
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=BATCH_BYTES
        ) as out:
            for record in chain([first_record], records):
                _write_page(out, record, date)
                num_records, bytes_written = num_records + 1, out.tell()
                if bytes_written >= file_bytes:
                    break
        file_system.move(temp_path, f"{output_dir}/{file_name}")
        yield pa.record_batch(
            [[f"{folder}/{file_name}"], [num_records], [bytes_written]], _FILES_SCHEMA
        )


def _write_page(out: BinaryIO, rows: Iterator[dict], date: str) -> None:
    chunks = (
        next(duplicates) for _, duplicates in groupby(rows, itemgetter("chunk_no"))
    )
    page = next(chunks)
    is_revisit = page["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{warc_format.base32(page['sha1'])}",
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to"],
            "WARC-Refers-To-Target-URI": _encode_target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["payload_bytes"],
    }
    payload = (chunk["data"] for chunk in chain([page], chunks))
    stored_bytes = 0 if is_revisit else page["payload_bytes"]
    warc_format.write_record(
        out,
        fields,
        warc_format.format_header("HTTP/1.1 200 OK", http_fields),
        payload,
        stored_bytes,
    )


def _encode_target_uri(url: str | None) -> str:
    """Percent-encode a URL for use in a header. The field is required, so a missing URL becomes ``about:blank``."""
    return quote(url or "about:blank", safe=string.punctuation)


def _read_files(
    chunk_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        for fields, chunk in _read_file(path, chunk_bytes):
            record_key = {"path": path, "record_id": fields.get("warc-record-id")}
            rows.append(
                record_key
                | chunk._asdict()
                | {"fields": fields if chunk.is_last else None}
            )
            buffered_bytes += len(chunk.data)
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)


def _read_file(
    path: str, chunk_bytes: int
) -> Iterator[tuple[dict[str, str], warc_format.Chunk]]:
    file_system, file_path = _resolve_filesystem(path)
    with io.BufferedReader(
        file_system.open_input_stream(file_path, compression=None), CHUNK_BYTES
    ) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek(2).startswith(_GZIP_MAGIC)
            else raw
        )
        try:
            yield from warc_format.read_records(stream, chunk_bytes)
        except (
            warc_format.CorruptArchiveError,
            EOFError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            raise warc_format.CorruptArchiveError(f"{path}: {error}") from error
