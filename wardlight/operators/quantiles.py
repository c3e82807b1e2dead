"""Exact order statistics in bounded memory.

Spark's ``median`` collects all distinct values of a group in one task. This module instead builds a
histogram with map-side partial aggregation and refines only the buckets that contain a target rank.
Measurements have few significant digits, so one pass is almost always enough; other data takes an
additional pass for every 16 bits of precision required.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlight.operators.joins import lookup_join
from wardlight.session import materialize
from wardlight.sources.tables import create_local_dataframe

BUCKETS_PER_DOUBLING = 4096
BUCKETS_PER_REFINEMENT = 65536

MEDIAN_RANKS = {
    "least": "1",
    "lower_middle": "(n + 1) DIV 2",
    "upper_middle": "n DIV 2 + 1",
    "greatest": "n",
}


class ColumnSummary(NamedTuple):
    """The non-null count, minimum, exact median and maximum of a column."""

    n: int
    least: float
    median: float
    greatest: float


def magnitude_bucket_sql(value_sql: str) -> str:
    """Return SQL for an order-preserving, log-scale bucket index that does not require a known value range."""
    shifted_log2_sql = f"log2(abs(CAST({value_sql} AS DOUBLE))) + 1100"
    return f"coalesce(CAST(signum({value_sql}) AS BIGINT) * floor(({shifted_log2_sql}) * {BUCKETS_PER_DOUBLING}), 0)"


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket_sql: str
) -> DataFrame:
    """Compute each bucket's ``size``, ``low`` and ``high``, the count ``before`` it and the group ``total``."""
    group_window = Window.partitionBy(*keys)
    size_sql = "sum(times)" if "times" in values_df.columns else "count(*)"
    return (
        values_df.filter("value IS NOT NULL")
        .groupBy(*keys, expr(bucket_sql).alias("bucket"))
        .agg(
            expr(f"{size_sql} AS size"),
            expr("min(value) AS low"),
            expr("max(value) AS high"),
        )
        .withColumns(
            {
                "before": F.sum("size").over(group_window.orderBy("bucket"))
                - col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
    )


def _locate_rank_buckets(histogram_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each target rank's bucket, its rank within that bucket and, if resolved, its value in ``found``."""
    return (
        histogram_df.filter("rank > before AND rank <= before + size")
        .selectExpr(
            *keys, "n", "statistic", "rank - before AS rank", "size", "low", "high"
        )
        .selectExpr(
            "*",
            "CASE WHEN rank = 1 OR low = high THEN low WHEN rank = size THEN high END AS found",
        )
    )


def _locate_initial_buckets(
    values_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    target_ranks_sql = ", ".join(
        f"'{name}', CAST({rank} AS BIGINT)" for name, rank in ranks.items()
    )
    histogram_df = _build_histogram(
        values_df, keys, magnitude_bucket_sql("value")
    ).withColumnRenamed("total", "n")
    return _locate_rank_buckets(
        histogram_df.selectExpr(
            "*", f"explode(map({target_ranks_sql})) AS (statistic, rank)"
        ),
        keys,
    )


def _refine_rank_buckets(
    values_df: DataFrame, keys: Sequence[str], unresolved_df: DataFrame
) -> DataFrame:
    candidates_df = lookup_join(values_df, unresolved_df, keys, "inner").filter(
        "value BETWEEN low AND high"
    )
    bucket_sql = f"floor((value - low) / (high - low) * {BUCKETS_PER_REFINEMENT})"
    return _locate_rank_buckets(
        _build_histogram(candidates_df, [*keys, "n", "statistic", "rank"], bucket_sql),
        keys,
    )


def compute_order_statistics(
    values_df: DataFrame, keys: Sequence[str], ranks: Mapping[str, str]
) -> DataFrame:
    """Compute each group's non-null ``value`` count ``n`` and the value at each named rank.

    Ranks are 1-based SQL expressions over ``n`` and the keys; an out-of-range rank gives null. Values
    must be finite doubles or integers, and are weighted by the ``times`` column if present.
    Groups with no value at any requested rank are omitted.
    """
    pass_dfs = [materialize(_locate_initial_buckets(values_df, keys, ranks))]
    while not (unresolved_df := pass_dfs[-1].filter("found IS NULL")).isEmpty():
        pass_dfs.append(
            materialize(_refine_rank_buckets(values_df, keys, unresolved_df))
        )
    agg_exprs = [
        expr(f"max(IF(statistic = '{name}', found, NULL)) AS {name}") for name in ranks
    ]
    return reduce(DataFrame.union, pass_dfs).groupBy(*keys, "n").agg(*agg_exprs)


def collect_order_statistics(
    values_df: DataFrame, key: str, ranks: Mapping[str, str]
) -> dict[Any, dict[str, Any]]:
    """Like ``compute_order_statistics``, but return dicts without nulls, for a low-cardinality key such as level."""
    statistics: dict[Any, dict[str, Any]] = {}
    buckets_df = _locate_initial_buckets(values_df, [key], ranks)
    while True:
        unresolved_rows = []
        for row in buckets_df.collect():
            if row.found is None:
                unresolved_rows.append(row)
            else:
                statistics.setdefault(row[key], {"n": row.n})[row.statistic] = row.found
        if not unresolved_rows:
            return statistics
        buckets_df = _refine_rank_buckets(
            values_df,
            [key],
            create_local_dataframe(
                values_df.sparkSession, unresolved_rows, buckets_df.schema.toDDL()
            ),
        )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, with one row per input row and column."""
    stack_args = ", ".join(f"'{column}', {column}" for column in columns)
    return df.selectExpr(
        *keep_cols, f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
    )


def compute_group_medians(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``ColumnSummary`` fields for each group with a non-null ``value``, for any number of groups."""
    median_sql = "IF(lower_middle = upper_middle, lower_middle, lower_middle / 2 + upper_middle / 2) AS median"
    return compute_order_statistics(values_df, keys, MEDIAN_RANKS).selectExpr(
        *keys, "n", "least", median_sql, "greatest"
    )


def collect_column_summaries(values_df: DataFrame) -> dict[str, ColumnSummary]:
    """Return a ``ColumnSummary`` for each column in the output of ``unpivot_columns``, skipping all-null columns."""

    def build_summary(
        n: int, least: float, lower_middle: float, upper_middle: float, greatest: float
    ) -> ColumnSummary:
        median = (
            lower_middle
            if lower_middle == upper_middle
            else lower_middle / 2 + upper_middle / 2
        )
        return ColumnSummary(n, least, median, greatest)

    statistics = collect_order_statistics(values_df, "column_name", MEDIAN_RANKS)
    return {
        column: build_summary(**column_stats)
        for column, column_stats in sorted(statistics.items())
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, skipping all-null columns."""
    return {
        column: summary.median
        for column, summary in collect_column_summaries(
            unpivot_columns(df, columns)
        ).items()
    }
