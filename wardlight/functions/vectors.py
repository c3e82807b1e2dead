"""Feature column conversions between arrays (in tables), ML vectors (in Spark) and matrices (in Python tasks).

Text features are mostly zeros, so feature matrices built here remain sparse ML vectors until explicitly
converted to arrays. All operators accept both representations.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unwrap_udt
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructField, StructType

from wardlight.errors import TableTooLargeError
from wardlight.session import ship_package


class BatchAssembler(NamedTuple):
    """Builds a batch's ``features`` from its ``columns`` in a Python task, which is faster than transferring them."""

    columns: Sequence[str]
    features: Callable[..., pa.Array]


def is_array(df: DataFrame, column: str = "features") -> bool:
    return isinstance(df.schema[column].dataType, ArrayType)


def as_array(df: DataFrame, column: str = "features") -> Column:
    return (
        col(column)
        if is_array(df, column)
        else vector_to_array(col(column)).alias(column)
    )


def as_vector(df: DataFrame, column: str = "features") -> Column:
    return (
        array_to_vector(col(column)).alias(column)
        if is_array(df, column)
        else col(column)
    )


def as_arrow_compatible(df: DataFrame, column: str = "features") -> Column:
    """Return the column in an Arrow-compatible form that ``to_matrix`` accepts, preserving sparsity."""
    return col(column) if is_array(df, column) else unwrap_udt(column).alias(column)


def nonzero_entries(df: DataFrame) -> DataFrame:
    """Explode ``features`` into one (``slot``, ``value``) row per non-zero entry, without densifying."""
    if is_array(df):
        return df.selectExpr("posexplode(features) AS (slot, value)").where(
            "value != 0"
        )
    unwrapped_df = df.select(as_arrow_compatible(df)).select("features.*")
    exploded_df = unwrapped_df.selectExpr(
        "indices", "posexplode(values) AS (place, value)"
    )
    return exploded_df.selectExpr(
        "coalesce(indices[place], place) AS slot", "value"
    ).where("value != 0")


def get_vector_width(df: DataFrame, column: str = "features") -> int:
    """Return the vector size from column metadata or the first row, else 0. Assumes all vectors are the same size."""
    num_attrs = df.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    if num_attrs:
        return num_attrs
    first_row = df.select(column).first()
    return len(first_row[0]) if first_row else 0


def drop_vector_slots(df: DataFrame, slots_to_drop: Collection[int]) -> DataFrame:
    """Drop the given slots from ``features``, converting it to ML vectors and preserving sparsity."""
    if not slots_to_drop:
        return df
    slots_to_keep = [
        slot for slot in range(get_vector_width(df)) if slot not in slots_to_drop
    ]
    vector_df = df.withColumn("_whole", as_vector(df)).drop("features")
    return (
        VectorSlicer(inputCol="_whole", outputCol="features", indices=slots_to_keep)
        .transform(vector_df)
        .drop("_whole")
    )


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow batch of ``as_arrow_compatible`` values to a dense matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_struct(column.type):
        values = column.flatten().to_numpy()
        return values.reshape(len(column), len(values) // len(column))
    row_idx, slot_idx, entry_values, width = to_entries(column)
    matrix = np.zeros((len(column), width))
    matrix[row_idx, slot_idx] = entry_values
    return matrix


def to_entries(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Convert a non-empty Arrow batch of ``as_arrow_compatible`` values to COO format: (rows, slots, values, width)."""
    if not pa.types.is_struct(column.type):
        matrix = to_matrix(column)
        return *matrix.nonzero(), matrix[matrix != 0], matrix.shape[1]
    _, sizes, indices, values = column.flatten()
    lengths = values.value_lengths().to_numpy()
    row_idx = np.repeat(np.arange(len(column)), lengths)
    slot_idx = np.arange(len(row_idx)) - (np.cumsum(lengths) - lengths)[row_idx]
    is_sparse = indices.is_valid().to_numpy(zero_copy_only=False)
    slot_idx[is_sparse[row_idx]] = indices.flatten().to_numpy()
    return (
        row_idx,
        slot_idx,
        values.flatten().to_numpy(),
        sizes[0].as_py() if is_sparse[0] else int(lengths[0]),
    )


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def from_entries(
    counts: np.ndarray, slots: np.ndarray, values: np.ndarray, width: int
) -> pa.StructArray:
    """Build an Arrow array of sparse ML vectors from per-row entry counts, ascending slots and their values."""
    offsets = np.append(0, np.cumsum(counts)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, entries)
        for entries in (slots.astype(np.int32), values)
    )
    field_arrays = [
        np.zeros(len(counts), np.int8),
        np.full(len(counts), width, np.int32),
        *list_arrays,
    ]
    return pa.StructArray.from_arrays(field_arrays, VectorUDT.sqlType().names).cast(
        to_arrow_type(VectorUDT())
    )


def with_sparse_features(df: DataFrame, width: int) -> DataFrame:
    """Replace the ``slots`` and ``slot_values`` array columns with a sparse ML vector column, ``features``."""
    if width > np.iinfo(np.int32).max:
        raise TableTooLargeError(f"an ML vector cannot have {width} slots")
    ship_package(df.sparkSession)

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, values = (
                batch[name].flatten().to_numpy() for name in ("slots", "slot_values")
            )
            vectors = from_entries(
                batch["slots"].value_lengths().to_numpy(), slots, values, width
            )
            yield batch.drop_columns(["slots", "slot_values"]).append_column(
                "features", vectors
            )

    features_field = StructField(
        "features", VectorUDT(), metadata={"ml_attr": {"num_attrs": width}}
    )
    return df.mapInArrow(
        convert_batches,
        StructType([*df.drop("slots", "slot_values").schema, features_field]),
    )


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    """Compute a numerically stable softmax."""
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)
