"""Streaming queries that maintain small tables of running aggregates.

Most reuse the batch aggregation in update mode: Spark keeps one state row per key, applies map-side
partial aggregation, and emits only the keys that changed. No watermark is set, because late data must
always be counted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from wardlight.functions import levels
from wardlight.operators import metrics, search_logs, weights
from wardlight.operators.cleaning import LEVEL_EXPR
from wardlight.operators.predictions import filter_evaluable
from wardlight.schema import LEVELS
from wardlight.session import materialize, ship_package
from wardlight.sources.batch_tables import KeyedTable
from wardlight.streaming.runner import start_foreach_batch, upsert_stream

_SECONDS_PER_DAY = 86_400

# Consecutive visit ids arrive together, so bucket them under one state key to process them in one Python call.
_VISITS_PER_KEY = 256
# State stored per visit, in the sort order that determines its current record.
_STATE_COLUMNS = ["visit_id", "updated", "record_id", "level"]
_MIN_TIMESTAMP = -(2**63)


def model_metrics_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/model_metrics", ["model_name"])


def daily_under_triage_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/daily_under_triage", ["model_name", "day"])


def best_trials_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/best_trials", ["search_id"])


def class_weights_table(spark: SparkSession, out: str) -> KeyedTable:
    return KeyedTable(spark, f"{out}/class_weights", ["level"])


def track_model_metrics(
    outputs: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each model's confusion matrix and summary metrics into ``model_metrics_table``."""
    summary_df = metrics.summary(filter_evaluable(outputs), ["model_name"])
    updates_df = summary_df.select(
        "model_name", "n", "confusion", "accuracy", "f1_macro", "f1_weighted", "kappa"
    )
    return upsert_stream(
        updates_df, model_metrics_table(outputs.sparkSession, out), out, interval
    )


def track_daily_under_triage(
    outputs: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert severe and under-triaged patient counts per model and UTC day into ``daily_under_triage_table``."""
    day_expr = f"date_from_unix_date(INT(floor(unix_seconds(scored_at) / {_SECONDS_PER_DAY}))) AS day"
    counts_df = (
        filter_evaluable(outputs)
        .groupBy("model_name", expr(day_expr))
        .agg(
            expr("count(*) AS n"),
            expr(f"count_if({levels.IS_SEVERE}) AS severe"),
            expr(f"count_if({levels.IS_UNDER_TRIAGED}) AS under_triaged"),
        )
    )
    updates_df = counts_df.selectExpr("*", "try_divide(under_triaged, severe) AS rate")
    return upsert_stream(
        updates_df, daily_under_triage_table(outputs.sparkSession, out), out, interval
    )


def track_best_trials(
    trials: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each search's trial count and best trial into ``best_trials_table``."""
    updates_df = search_logs.best_trials(trials).select(
        "search_id", "trials", "best_trial_id", "best_trial_no", "best_f1"
    )
    return upsert_stream(
        updates_df, best_trials_table(trials.sparkSession, out), out, interval
    )


def track_class_weights(
    records: DataFrame, out: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert visit counts and weights per level into ``class_weights_table``, using each visit's current record.

    Keyed state holds each visit's current level and converts a micro-batch into count deltas: +1 for a visit's new
    level and -1 for its old one. Deltas are added to the counts as of the previous batch, so retries are idempotent,
    and a batch reads only the state for its own visits rather than the full history.
    """
    ship_package(records.sparkSession)
    table = class_weights_table(records.sparkSession, out)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize(batch_df.groupBy("level").agg(F.sum("n").alias("n")))
        if table.has_batches(before=batch_id):
            counts_df = counts_df.union(
                table.read(before=batch_id).select("level", "n")
            )
        table.upsert(
            weights.build_weight_table(
                weights.build_count_table(counts_df, amount="n")
            ).drop("share"),
            batch_id,
        )

    valid_df = records.where("visit_id IS NOT NULL").selectExpr("*", LEVEL_EXPR)
    keyed_df = valid_df.selectExpr(
        f"visit_id DIV {_VISITS_PER_KEY} AS key",
        "visit_id",
        f"coalesce(unix_micros(updated_at), {_MIN_TIMESTAMP}) AS updated",
        f"coalesce(record_id, {_MIN_TIMESTAMP}) AS record_id",
        "BIGINT(coalesce(level, 0)) AS level",
    )
    state_schema = ", ".join(f"{column} array<bigint>" for column in _STATE_COLUMNS)
    grouped = keyed_df.groupBy("key")
    deltas_df = grouped.applyInPandasWithState(
        _compute_level_count_deltas,
        "level int, n bigint",
        state_schema,
        "update",
        "NoTimeout",
    )
    return start_foreach_batch(deltas_df, write_batch, out, interval)


def _compute_level_count_deltas(
    key: tuple[int], arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a key's state with the latest record per visit and yield the change in visit count per level."""
    previous = current = np.array(
        state.get if state.exists else [[]] * len(_STATE_COLUMNS), np.int64
    )
    for pdf in arrivals:
        records = np.hstack([current, pdf[_STATE_COLUMNS].to_numpy(np.int64).T])
        records = records[:, np.lexsort(records[::-1])]
        current = records[:, np.append(records[0, 1:] != records[0, :-1], True)]
    state.update(tuple(current.tolist()))
    new_counts, old_counts = (
        np.bincount(visits[-1], minlength=len(LEVELS) + 1)[1:]
        for visits in (current, previous)
    )
    yield pd.DataFrame({"level": LEVELS, "n": new_counts - old_counts})
