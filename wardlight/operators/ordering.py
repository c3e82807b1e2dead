"""Ranking and running aggregates for groups that are too large for a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    least,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from wardlight.session import materialize

SortOrder = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: SortOrder, order_by: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark pushes the ``row_number`` limit into each map task before the shuffle, so even a group with
    millions of rows shuffles only ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordering by ``order_cols`` descending with nulls last."""
    return top_n_per_group(
        df, keys, [desc_nulls_last(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    order_by: SortOrder,
    output_col: str,
    value: Column,
    agg_func: Callable[[Column | str], Column],
    merge_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per segment and merge in the aggregate of the group's preceding segments."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(segment_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(*keys, segment_col)
        .agg(agg_func(value).alias("_own"))
        .select(
            struct(*keys, segment_col).alias("_place"),
            agg_func("_own").over(preceding_window).alias("_carried"),
        )
    )
    running_window = (
        Window.partitionBy("_place")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("_place", struct(*keys, segment_col))
        .join(offsets_df, "_place")
        .withColumn(
            output_col,
            merge_func(col("_carried"), agg_func(value).over(running_window)),
        )
        .drop("_place", "_carried")
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    order_by: SortOrder,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number within each group.

    ``segment_col`` must be non-decreasing in ``order_by`` order and split each group into segments of
    manageable size. Each task then sorts a segment rather than a whole group.
    """
    return running_sum(df, keys, segment_col, order_by, output_col, lit(1))


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    order_by: SortOrder,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per group, including the current row; see ``running_count``."""
    return _with_running_aggregate(
        df,
        keys,
        segment_col,
        order_by,
        output_col,
        value,
        F.sum,
        lambda a, b: zeroifnull(a) + b,
    )


def running_min(
    df: DataFrame,
    keys: Sequence[str],
    segment_col: str,
    order_by: SortOrder,
    output_col: str,
    value: Column,
) -> DataFrame:
    """Add the cumulative minimum of ``value`` per group, including the current row; see ``running_count``."""
    return _with_running_aggregate(
        df, keys, segment_col, order_by, output_col, value, F.min, least
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group for any total ordering, using range partitions as segments."""
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize first to give both branches of the plan the same partitions.
    return running_count(
        materialize(partitioned_df), keys, "_range", order_by, output_col
    ).drop("_range")
