from pathlib import Path
from types import SimpleNamespace

import pytest

from wardlight import session
from wardlight.errors import MissingColumnsError, MissingInputError, TableTooLargeError
from wardlight.functions.sql import literal, map_lookup
from wardlight.sources import batch_tables, storage, tables
from wardlight.sources.batch_tables import AppendTable, KeyedTable
from wardlight.sources.tables import create_local_dataframe


def test_publish_updates_latest_version_only_on_success(spark, out):
    for value in (1, 2):
        with storage.publish(spark, out) as version_dir:
            storage.write_json(spark, f"{version_dir}/value.json", value)
    with pytest.raises(RuntimeError), storage.publish(spark, out) as version_dir:
        storage.write_json(spark, f"{version_dir}/value.json", 3)
        raise RuntimeError
    assert (
        storage.read_json(
            spark, f"{storage.resolve_latest_version(spark, out)}/value.json"
        )
        == 2
    )
    assert len(storage.list_complete_versions(spark, out)) == 2


def test_publish_resumes_only_incomplete_version(spark, out):
    with pytest.raises(RuntimeError), storage.publish(
        spark, out, resume=True
    ) as incomplete_dir:
        storage.write_json(spark, f"{incomplete_dir}/part.json", 1)
        raise RuntimeError
    with pytest.raises(MissingInputError):
        storage.resolve_latest_version(spark, out)
    with storage.publish(spark, out, resume=True) as resumed_dir:
        assert resumed_dir == incomplete_dir
    with storage.publish(spark, out, resume=True) as new_dir:
        assert new_dir != incomplete_dir


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.new_work_folder(spark, "x").startswith(checkpoint_dir)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        session.get_shared_folder(cluster_session)


def test_input_validation_raises_descriptive_errors(spark, out):
    with pytest.raises(MissingInputError, match="nothing.parquet"):
        tables.read_table(spark, out, "nothing")
    with pytest.raises(MissingColumnsError, match="level"):
        tables.require_columns(spark.range(1), ["id", "level"], "the table")
    with pytest.raises(TableTooLargeError):
        tables.collect_bounded(spark.range(4), 3, "the table")


def test_sql_literals_round_trip_special_characters_and_extreme_values(spark):
    values = [
        "",
        "it's",
        "back\\slash",
        "${spark.app.name}",
        "줄\n바꿈",
        -1.5e-300,
        float("inf"),
        -(2**63),
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert (
        spark.range(1).selectExpr(map_lookup("id", {}, "INT", default=7)).first()[0]
        == 7
    )


def test_append_is_idempotent_per_batch_id(spark, out):
    table = AppendTable(spark, out)
    for batch_id in (0, 1, 1):
        table.append(spark.range(2), batch_id)
    assert (table.read().count(), table.read(before=1).count()) == (4, 2)


def test_append_table_compaction_preserves_batch_history(spark, out, monkeypatch):
    monkeypatch.setattr(batch_tables, "BATCHES_PER_SHELF", 3)
    table = AppendTable(spark, out)
    for batch_id in (0, 1, 2, 2, 3, 4, 5, 6):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (
        sorted(row.id for row in table.read().collect()) == [*range(7)]
        and table.read(before=5).count() == 5
    )
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_keyed_table_keeps_latest_record_after_compaction(spark, out):
    table = KeyedTable(spark, out, ["key"], ["edited"], compact_every=2)
    batches = [
        [(1, 5, "a"), (2, None, "b")],
        [(1, 4, "late")],
        [(2, 1, "c")],
        [(3, None, "d"), (2, 1, "again")],
    ]
    for rows in batches:
        table.upsert(
            create_local_dataframe(spark, rows, "key int, edited int, value string")
        )
    assert sorted(table.read().collect()) == [
        (1, 5, "a"),
        (2, 1, "again"),
        (3, None, "d"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_failed_upsert_preserves_previous_state_and_can_be_retried(spark, out):
    table = KeyedTable(spark, out, ["id"])
    table.upsert(spark.range(2).selectExpr("id", "1L AS value"))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(3).selectExpr(
                "id", "IF(id < 2, 2L, raise_error('stopped')) AS value"
            )
        )
    assert sorted(table.read().collect()) == [(0, 1), (1, 1)]
    table.upsert(spark.range(3).selectExpr("id", "2L AS value"))
    assert sorted(table.read().collect()) == [(0, 2), (1, 2), (2, 2)]
