"""Test order statistics, running aggregates and lookup joins, including code paths used only for large inputs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr

from tests.support import assert_same_rows, physical_plan
from wardlight.operators import joins, ordering, quantiles
from wardlight.sources.tables import create_local_dataframe


def test_medians_are_exact_for_clustered_and_extreme_values(spark):
    rng = np.random.default_rng(1)
    groups = {
        "crowded": 1e9 + rng.random(5000) * 1e-3,
        "crowded twice": np.append(1 + rng.integers(0, 3000, 2001) * 2.0**-52, 1.00001),
        "signed": rng.standard_normal(4000) * 10.0 ** rng.integers(-300, 300, 4000),
        "huge": np.array([1.6e308, 1.7e308]),
        "tiny": np.array([5e-324, 1e-323, 1.5e-323]),
        "zeros": np.array([-0.0, 0.0, 0.0, -1.0]),
        None: np.array([1.0, 2.0, 4.0, 8.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_local_dataframe(
        spark, [*rows, ("no number", None)], "name string, value double"
    ).repartition(5)
    actual = {
        row.name: row[1:]
        for row in quantiles.compute_group_medians(df, ["name"]).collect()
    }
    medians = {
        name: 2 * np.median(v / 2) if name == "huge" else np.median(v)
        for name, v in groups.items()
    }
    assert actual == {
        name: (len(v), v.min(), medians[name], v.max()) for name, v in groups.items()
    }
    value_counts_df = df.groupBy(
        expr("coalesce(name, 'None') AS column_name"), "value"
    ).agg(expr("count(*) AS times"))
    assert quantiles.collect_column_summaries(value_counts_df) == {
        str(name): summary for name, summary in actual.items()
    }


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(3000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 2) AS key", "xxhash64(id) AS value"
    )
    pdf = (
        ordering.with_row_number(df, ["key"], [desc("value")], "place")
        .toPandas()
        .sort_values("value")[::-1]
    )
    assert (pdf.place == pdf.groupby("key", dropna=False).cumcount() + 1).all()


def test_running_min_carries_across_segments(spark):
    pdf = pd.DataFrame({"step": range(600), "x": np.random.default_rng(2).random(600)})
    pdf = pdf.assign(key=pdf.step % 3, segment=pdf.step // 50)
    result_df = ordering.running_min(
        spark.createDataFrame(pdf), ["key"], "segment", ["step"], "low", col("x")
    )
    assert (
        result_df.toPandas().sort_values("step").low.tolist()
        == pdf.groupby("key").x.cummin().tolist()
    )


def test_latest_records_applies_window_group_limit_before_shuffle(spark):
    plan = physical_plan(
        ordering.get_latest_records(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert "WindowGroupLimit" in plan.split("Exchange")[-1]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_uses_salted_join_and_matches_broadcast_join(
    spark, monkeypatch, how
):
    df = spark.range(900, numPartitions=40).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id % 7) AS key"
    )
    lookup_df = create_local_dataframe(
        spark, [(None, "none"), (1, "one"), (9, "unused")], "key bigint, name string"
    )
    broadcast_join_df = joins.lookup_join(df, lookup_df, ["key"], how)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    monkeypatch.setattr(joins, "MOST_HOT_KEYS", 1)
    salted_join_df = joins.lookup_join(df, lookup_df, ["key"], how)
    assert "_salt" in physical_plan(salted_join_df) and "_salt" not in physical_plan(
        broadcast_join_df
    )
    assert broadcast_join_df.where("name = 'none'").count() == 300
    assert_same_rows(salted_join_df, broadcast_join_df)
    salted_df, replicated_df = joins._salt_hot_keys(df, lookup_df, ["key"])
    assert (
        salted_df.where("key IS NULL").select("_salt").distinct().count() == 6
        and replicated_df.count() == 8
    )
