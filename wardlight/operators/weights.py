"""Class counts and balanced class weights for triage levels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wardlight.functions.sql import map_lookup
from wardlight.schema import LEVELS
from wardlight.sources.tables import collect_bounded, create_local_dataframe

LevelCounts = Mapping[int, int]


def build_count_table(
    df: DataFrame, keys: Sequence[str] = (), amount: str = "1"
) -> DataFrame:
    """Return one row per group and ``level`` with its count ``n`` (including zeros) and the group's ``total``."""
    sum_exprs = [
        expr(f"coalesce(sum({amount}) FILTER (WHERE level = {k}), 0) AS n{k}")
        for k in LEVELS
    ]
    total_sql = " + ".join(f"n{k}" for k in LEVELS)
    stack_args = ", ".join(f"{k}, n{k}" for k in LEVELS)
    wide_df = df.groupBy(*keys).agg(*sum_exprs)
    return wide_df.selectExpr(
        *keys,
        f"stack({len(LEVELS)}, {stack_args}) AS (level, n)",
        f"{total_sql} AS total",
    )


def build_weight_table(counts_df: DataFrame) -> DataFrame:
    """Add ``share`` and a balanced ``weight`` to ``build_count_table`` output; absent levels get a null weight."""
    weight_sql = f"try_divide(total, {len(LEVELS)} * n) AS weight"
    return counts_df.selectExpr("*", "try_divide(n, total) AS share", weight_sql).drop(
        "total"
    )


def counts_from_table(counts_df: DataFrame) -> dict[int, int]:
    rows = collect_bounded(
        counts_df.filter("n > 0").select("level", "n"), len(LEVELS), "the class counts"
    )
    return dict(sorted(rows))


def counts_to_table(spark: SparkSession, counts: LevelCounts) -> DataFrame:
    return create_local_dataframe(
        spark,
        [(level, counts.get(level, 0)) for level in LEVELS],
        "level int, n bigint",
    )


def collect_level_counts(df: DataFrame) -> dict[int, int]:
    """Return the row count for each level present in ``df``."""
    return counts_from_table(build_count_table(df))


def compute_balanced_weights(
    counts: LevelCounts, num_classes: int | None = None
) -> dict[int, float]:
    """Compute N / (num_classes * n) per level; ``num_classes`` defaults to the number of levels present."""
    nonzero_counts = {level: n for level, n in counts.items() if n}
    return {
        level: sum(nonzero_counts.values()) / ((num_classes or len(nonzero_counts)) * n)
        for level, n in nonzero_counts.items()
    }


def with_weights(df: DataFrame, weights: Mapping[int, float]) -> DataFrame:
    """Add a ``weight`` column, defaulting to 1 for levels missing from ``weights``."""
    return df.withColumn(
        "weight", expr(map_lookup("level", weights, "DOUBLE", default=1.0))
    )
