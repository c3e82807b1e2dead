"""Shared test helpers."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from wardlight.functions.vectors import as_array
from wardlight.sources.tables import create_local_dataframe

MATRIX_SCHEMA = "row_id bigint, level int, features array<double>"


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return str([_sort_key(item) for item in value])
    return f"{round(value, 9) + 0.0:.6g}" if isinstance(value, float) else str(value)


def _values_match(actual, expected):
    if isinstance(actual, dict) and isinstance(expected, dict):
        return list(actual) == list(expected) and _values_match(
            list(actual.values()), list(expected.values())
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same rows in any order, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    pairs = zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)),
        strict=True,
    )
    mismatches = [pair for pair in pairs if not _values_match(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def create_matrix_df(spark, points, levels, ids=None):
    ids = range(len(points)) if ids is None else ids
    rows = zip(
        map(int, ids), map(int, levels), np.asarray(points, float).tolist(), strict=True
    )
    return create_local_dataframe(spark, rows, MATRIX_SCHEMA)


def make_blobs(
    num_rows, num_features=6, seed=0, class_weights=(0.1, 0.2, 0.3, 0.25, 0.15)
):
    """Generate points from five Gaussian clusters and return them with their levels (1-5)."""
    rng = np.random.default_rng(seed)
    levels = rng.choice(5, num_rows, p=class_weights)
    return (
        1.5 * rng.standard_normal((5, num_features))[levels]
        + rng.standard_normal((num_rows, num_features)),
        levels + 1,
    )


def collect_vectors(df, key, column="features"):
    """Collect a vector column into a NumPy matrix, ordered by ``key``."""
    table = df.select(key, as_array(df, column)).toArrow().sort_by(key)
    return np.stack(table[column].to_numpy())


def pairwise_distances(points):
    return np.array(
        [np.sqrt(np.square(points - point).sum(axis=1)) for point in points]
    )


def macro_f1(y_true, y_pred):
    level_masks = (
        (y_true == level, y_pred == level) for level in np.union1d(y_true, y_pred)
    )
    return np.mean(
        [
            2 * np.sum(true_mask & pred_mask) / (np.sum(true_mask) + np.sum(pred_mask))
            for true_mask, pred_mask in level_masks
        ]
    )


def assert_beats_majority(y_true, y_pred, margin=0.1):
    y_true = np.asarray(y_true)
    y_pred = np.asarray(y_pred)
    assert np.mean(y_true == y_pred) >= np.bincount(y_true).max() / len(y_true) + margin


def assert_valid_probabilities(predictions):
    probs = np.stack(predictions.probs)
    assert probs.shape[1] == 5 and (probs >= 0).all()
    np.testing.assert_allclose(probs.sum(axis=1), 1)
    assert (probs.argmax(axis=1) + 1 == predictions.predicted_level).all()


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv(csv_dir):
    return pd.concat(
        map(pd.read_csv, sorted(Path(csv_dir).glob("*.csv"))), ignore_index=True
    )
