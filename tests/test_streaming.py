"""Test that each stream still matches the batch result after a restart that replays a micro-batch."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, connect_duckdb
from wardlight.operators.cleaning import clean_visits
from wardlight.plans import streams_sql
from wardlight.plans.inputs import load_saved_scorer
from wardlight.sources import deliveries
from wardlight.sources.tables import read_table, table_path
from wardlight.streaming import intake, monitors, runner


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, out):
    """Return a function that streams a table as two files, later rows first, then simulates a crash and restarts."""

    def run_with_restart(table_name, start_query):
        arrow_table = pq.read_table(table_path(awkward_dir, table_name))
        schema = read_table(spark, awkward_dir, table_name).schema
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        pq.write_table(
            arrow_table[len(arrow_table) // 2 :], input_dir / "first.parquet"
        )
        start_query(
            runner.read_parquet_stream(spark, str(input_dir), schema)
        ).awaitTermination()
        pq.write_table(
            arrow_table[: len(arrow_table) // 2], input_dir / "second.parquet"
        )
        start_query(
            runner.read_parquet_stream(spark, str(input_dir), schema)
        ).awaitTermination()
        # Delete the second micro-batch's commit log entry to simulate a crash just after it was written to the sink.
        for commit_file in ("1", ".1.crc"):
            (Path(out) / "progress" / "commits" / commit_file).unlink(missing_ok=True)
        resumed_query = start_query(
            runner.read_parquet_stream(spark, str(input_dir), schema)
        )
        resumed_query.awaitTermination()
        assert resumed_query.recentProgress[0].batchId == 1

    return run_with_restart


@pytest.mark.parametrize(
    ("table_name", "track", "stored", "expected"),
    [
        (
            "ed_visits",
            monitors.track_class_weights,
            monitors.class_weights_table,
            streams_sql.CURRENT_CLASS_WEIGHTS,
        ),
        (
            "model_outputs",
            monitors.track_model_metrics,
            monitors.model_metrics_table,
            streams_sql.RUNNING_METRICS,
        ),
        (
            "model_outputs",
            monitors.track_daily_under_triage,
            monitors.daily_under_triage_table,
            streams_sql.DAILY_UNDER_TRIAGE,
        ),
        (
            "search_trials",
            monitors.track_best_trials,
            monitors.best_trials_table,
            streams_sql.RUNNING_BEST_TRIALS,
        ),
    ],
    ids=["class weights", "model metrics", "daily under-triage", "best trials"],
)
def test_monitor_does_not_double_count_replayed_batch(
    spark, awkward_dir, out, interrupted, table_name, track, stored, expected
):
    interrupted(table_name, lambda stream_df: track(stream_df, out))
    assert_same_rows(
        stored(spark, out).read(),
        connect_duckdb(awkward_dir).sql(expected).to_arrow_table(),
    )


def test_each_form_is_scored_exactly_once(spark, awkward_dir, out, interrupted):
    scorer = load_saved_scorer(spark, awkward_dir)
    interrupted("triage_requests", lambda forms: intake.score_forms(forms, scorer, out))
    expected = (
        connect_duckdb(awkward_dir).sql(streams_sql.SCORED_FORMS).to_arrow_table()
    )
    assert_same_rows(spark.read.parquet(f"{out}/scores"), expected)
