"""Substring deduplication: remove passages that already occur earlier in the corpus.

Recompression assigns an anchor to each window of words, and consecutive windows with the same anchor form an
*anchor span*. Identical windows have identical anchors, so Spark only needs to group the spans by anchor:

* a span that is the only one for its anchor contains no duplicates;
* a span with the same content hash (the ``name`` column) as an earlier one is a duplicate in full;
* the rest are *contested*, for example at the ends of a shared passage, and are verified window by window.

Passages are considered equal when two 64-bit hashes match. Each task resolves duplicates among its own rows
before the shuffle, so a passage found in every document sends at most two rows per buffer to its anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lag, struct, when

from wardlight.errors import InvalidSettingsError
from wardlight.llm import recompression
from wardlight.llm.batches import positions_within_groups, slice_by_bytes
from wardlight.llm.columns import (
    DOC_KEY_COLUMNS,
    doc_key_columns,
    with_result_columns,
    to_working_df,
)
from wardlight.llm.words import (
    merge_spans,
    spans_or_empty,
    without_spans,
    word_count,
    count_span_words,
)
from wardlight.session import ship_package

WINDOW_WORDS = 20
MAX_WINDOW_WORDS = 2000
WORDS_PER_CHUNK = 1 << 15
ROWS_PER_BUFFER = 1 << 18

_OPEN, _REPEATED, _CONTESTED = range(3)
_SCHEMA = "anchor long, name long, doc long, edition long, start int, windows int, verdict byte"
_ROW_DTYPE = np.dtype(
    [(name, np.int64) for name in ("anchor", "name", "doc", "edition")]
    + [("start", np.int32), ("windows", np.int32), ("verdict", np.int8)]
)
_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier, ordered by id and then by position.

    Every row is returned with its deduplicated text, plus ``n_words``, ``n_removed`` and ``removed_spans``, which
    refer to the original text and replace input columns of the same name. Duplicates are detected on the input
    text, and words are compared exactly, ignoring the whitespace between them.

    Null, empty and short texts are unchanged, and long texts are parsed in overlapping chunks. Rows with the same
    id and text are treated as one document and get the same result. Other rows that share an id are ordered by
    text hash, and null ids sort last. Empty input produces empty output.
    """
    if not 1 <= window <= MAX_WINDOW_WORDS:
        raise InvalidSettingsError(f"a window has 1 to {MAX_WINDOW_WORDS} words")
    ship_package(docs.sparkSession)
    working_df = to_working_df(
        docs,
        **doc_key_columns(id_column, text_column),
        text=col(text_column).cast("string"),
    )
    # The texts are joined twice. Separating them from the caller's other columns lets both joins reuse one shuffle.
    texts_df = working_df.select(*DOC_KEY_COLUMNS, "text").dropDuplicates(
        DOC_KEY_COLUMNS
    )

    anchor_spans_df = working_df.select(*DOC_KEY_COLUMNS, "text").mapInArrow(
        partial(_emit_span_rows, window), _SCHEMA
    )
    findings = collect_set(struct("start", "windows", "verdict")).alias("findings")
    candidates_df = texts_df.join(
        _resolve_duplicates(anchor_spans_df).groupBy(*DOC_KEY_COLUMNS).agg(findings),
        DOC_KEY_COLUMNS,
    )
    windows_df = candidates_df.mapInArrow(partial(_emit_window_rows, window), _SCHEMA)
    merged_spans = merge_spans(
        col("start"), col("start") + col("windows") + (window - 1)
    ).alias("spans")
    duplicates_df = (
        _resolve_duplicates(windows_df)
        .filter(col("verdict") == _REPEATED)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(merged_spans)
    )

    spans = spans_or_empty("spans")
    result_columns = {
        text_column: without_spans(col("text"), spans),
        "n_words": word_count("text"),
        "n_removed": count_span_words(spans),
        "removed_spans": spans,
    }
    return with_result_columns(
        docs,
        texts_df.join(duplicates_df, DOC_KEY_COLUMNS, "left").join(
            working_df.drop("text"), DOC_KEY_COLUMNS
        ),
        result_columns,
    )


def _resolve_duplicates(df: DataFrame) -> DataFrame:
    """Classify the unresolved (``_OPEN``) rows of each anchor and return all repeated or contested rows."""
    anchor_window = Window.partitionBy("anchor").orderBy("name", *_POSITION_COLUMNS)
    full_frame = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_differs, edition_differs, start_differs = (
        lag(column).over(anchor_window) != col(column) for column in _POSITION_COLUMNS
    )
    is_duplicate = (lag("name").over(anchor_window) == col("name")) & (
        doc_differs | edition_differs | start_differs
    )
    verdict = (
        when(col("verdict") != _OPEN, col("verdict"))
        .when(is_duplicate, _REPEATED)
        .when(
            F.min("name").over(full_frame) != F.max("name").over(full_frame), _CONTESTED
        )
    )
    return df.select(*_POSITION_COLUMNS, "windows", verdict.alias("verdict")).filter(
        "verdict IS NOT NULL"
    )


def _emit_span_rows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buffer in _buffer_rows(
        rows
        for batch in _slice_batches(batches)
        for rows in _find_anchor_spans(batch, window)
    ):
        yield _to_record_batch(_prune_hot_anchors(_mark_local_duplicates(buffer)))


def _emit_window_rows(
    window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buffer in _buffer_rows(
        rows for batch in _slice_batches(batches) for rows in _windows(batch, window)
    ):
        yield _to_record_batch(_mark_local_duplicates(buffer))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"].fill_null(""))
    )


def _find_anchor_spans(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield an unresolved row for each anchor span in the batch.

    An anchor depends only on the words in its window, so texts can be concatenated and chunked at any position.
    """
    words, offsets = recompression.hash_words(batch["text"].fill_null(""))
    for chunk_start in range(0, len(words) - window + 1, WORDS_PER_CHUNK):
        chunk = words[chunk_start : chunk_start + WORDS_PER_CHUNK + window - 1]
        symbols, anchors = recompression.select_anchors(chunk, window)
        positions = chunk_start + np.arange(len(anchors))
        anchors[
            positions + window > offsets[np.searchsorted(offsets, positions, "right")]
        ] = -1
        boundaries = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
        is_within_text = anchors[boundaries[:-1]] >= 0
        span_starts = boundaries[:-1][is_within_text]
        window_counts = np.diff(boundaries)[is_within_text]

        anchor_symbols = symbols.take(anchors[span_starts])
        starts = np.stack([anchor_symbols.low, span_starts])
        ends = np.stack([anchor_symbols.high, span_starts + window_counts + window - 1])
        context_hashes, span_hashes = recompression.hash_passages(chunk, starts, ends)
        rows = _build_position_rows(
            batch, offsets, chunk_start + span_starts, window_counts, _OPEN
        )
        rows["anchor"], rows["name"] = (
            recompression.hash_pair(anchor_symbols.name, context_hashes),
            span_hashes,
        )
        yield rows


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[np.ndarray]:
    """Yield a row for each run of repeated windows and an unresolved row for each contested window."""
    words, offsets = recompression.hash_words(batch["text"].fill_null(""))
    starts, window_counts, verdicts = (
        field.to_numpy() for field in batch["findings"].flatten().flatten()
    )
    batch_starts = (
        np.repeat(offsets[:-1], pc.list_value_length(batch["findings"]).to_numpy())
        + starts
    )
    window_verdicts = np.full(len(words), _OPEN, np.int8)
    for verdict in (_CONTESTED, _REPEATED):
        mask = verdicts == verdict
        window_verdicts[
            np.repeat(batch_starts[mask], window_counts[mask])
            + positions_within_groups(window_counts[mask])
        ] = verdict

    boundaries = np.union1d(np.flatnonzero(np.diff(window_verdicts)) + 1, offsets)
    is_repeated = window_verdicts[boundaries[:-1]] == _REPEATED
    yield _build_position_rows(
        batch,
        offsets,
        boundaries[:-1][is_repeated],
        np.diff(boundaries)[is_repeated],
        _REPEATED,
    )
    contested_starts = np.flatnonzero(window_verdicts == _CONTESTED)
    for chunk_start in range(0, len(contested_starts), WORDS_PER_CHUNK):
        chunk = contested_starts[chunk_start : chunk_start + WORDS_PER_CHUNK]
        rows = _build_position_rows(batch, offsets, chunk, 1, _OPEN)
        rows["anchor"], rows["name"] = recompression.hash_windows(words, chunk, window)
        yield rows


def _build_position_rows(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    window_counts: np.ndarray | int,
    verdict: int,
) -> np.ndarray:
    """Build rows, with hashes unset, for runs of ``window_counts`` windows at batch-level word indices ``starts``."""
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    rows = np.zeros(len(starts), _ROW_DTYPE)
    rows["doc"], rows["edition"] = (
        batch[name].to_numpy()[text_indices] for name in DOC_KEY_COLUMNS
    )
    rows["start"], rows["windows"], rows["verdict"] = (
        starts - offsets[text_indices],
        window_counts,
        verdict,
    )
    return rows


def _buffer_rows(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_rows += len(chunk)
        if num_rows >= ROWS_PER_BUFFER:
            yield np.concatenate(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield np.concatenate(buffer)


def _same_as_previous(rows: np.ndarray, fields: Iterable[str]) -> np.ndarray:
    return np.append(
        False, np.all([rows[field][1:] == rows[field][:-1] for field in fields], axis=0)
    )


def _mark_local_duplicates(rows: np.ndarray) -> np.ndarray:
    """Sort a buffer as ``_resolve_duplicates`` does, drop identical rows from document copies and mark repeats."""
    rows = rows.take(np.argsort(rows["anchor"]))
    same_anchor = _same_as_previous(rows, ["anchor"])
    shared_indices = np.flatnonzero(same_anchor | np.roll(same_anchor, -1))
    order = np.lexsort(
        [
            rows[field][shared_indices]
            for field in reversed(["anchor", "name", *_POSITION_COLUMNS])
        ]
    )
    rows[shared_indices] = rows.take(shared_indices[order])
    rows = rows.compress(~_same_as_previous(rows, rows.dtype.names))
    rows["verdict"][_same_as_previous(rows, ["anchor", "name"])] = _REPEATED
    return rows


def _prune_hot_anchors(rows: np.ndarray) -> np.ndarray:
    """Mark all but the first two unresolved spans of each anchor as contested.

    Two distinct spans already make an anchor contested, so the rest need not be shuffled to its partition.
    """
    open_indices = np.flatnonzero(rows["verdict"] == _OPEN)
    anchors = rows["anchor"][open_indices]
    rows["verdict"][open_indices[2:][anchors[2:] == anchors[:-2]]] = _CONTESTED
    return rows


def _to_record_batch(rows: np.ndarray) -> pa.RecordBatch:
    """Convert rows to Arrow. Resolved rows only pass through the shuffle, so they are rekeyed to avoid skew."""
    is_resolved = rows["verdict"] != _OPEN
    rows["anchor"][is_resolved], rows["name"][is_resolved] = (
        rows["doc"] ^ rows["edition"]
    )[is_resolved], 0
    return pa.record_batch(
        {field: np.ascontiguousarray(rows[field]) for field in rows.dtype.names}
    )
