"""Median imputation and standardisation of numeric features."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import starmap
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from wardlight.functions.flags import TRAINING_RULES
from wardlight.functions.numbers import finite_or_null
from wardlight.functions.sql import literal
from wardlight.operators.cleaning import with_training_flags
from wardlight.operators.quantiles import (
    ColumnSummary,
    unpivot_columns,
    collect_column_summaries,
)
from wardlight.schema import FLAGS, MEASUREMENTS
from wardlight.sources.tables import collect_bounded, create_local_dataframe

MAX_FEATURES = 100_000
_MAX_MENTAL_GRADE = max(TRAINING_RULES.mental_grades.values())


class ScalingStats(NamedTuple):
    """A feature's missing count and exact median, and its mean and population standard deviation after imputation."""

    missing: int
    fill_value: float
    center: float
    spread: float


def standardize_sql(
    value: str, fill_value: float | None, center: float | None, spread: float | None
) -> str:
    """Build SQL to impute, centre and scale a value (0 without finite statistics). Constants are only centred."""
    if (
        center is None
        or spread is None
        or not math.isfinite(center)
        or not math.isfinite(spread)
    ):
        return "0D"
    fill_value = center if fill_value is None or math.isnan(fill_value) else fill_value
    imputed = f"nanvl(coalesce(DOUBLE({value}), {literal(fill_value)}), {literal(fill_value)})"
    return f"(({imputed} - {literal(center)}) / {literal(spread or 1.0)})"


def _power_of_two_scale(summary: ColumnSummary) -> float:
    """Return a power of two near the column's largest magnitude; dividing by it is exact and keeps squares finite."""
    return math.ldexp(
        1.0, math.frexp(max(abs(summary.least), abs(summary.greatest)))[1] - 1
    )


def _moments_sql(column: str, summary: ColumnSummary) -> str:
    value = f"coalesce({column}, {literal(summary.median)}) / {literal(_power_of_two_scale(summary))}"
    return f"array(avg({value}), stddev_pop({value})) AS {column}"


def _build_scaling_stats(
    column: str, summary: ColumnSummary, agg_row: Row
) -> ScalingStats:
    center, spread = (
        moment * _power_of_two_scale(summary) for moment in agg_row[column]
    )
    if summary.least == summary.greatest:
        center, spread = summary.median, 0.0
    return ScalingStats(agg_row.records - summary.n, summary.median, center, spread)


def _build_flag_scaling_stats(
    cumulative_counts: Sequence[int], row_count: int
) -> ScalingStats:
    """Derive a flag's statistics from the number of records at or above each grade, starting at grade 1."""
    median = sum(
        1.0 if 2 * n > row_count else 0.5 if 2 * n == row_count else 0.0
        for n in cumulative_counts
    )
    total = sum(cumulative_counts)
    sum_squares = sum(
        (2 * grade - 1) * n for grade, n in enumerate(cumulative_counts, start=1)
    )
    return ScalingStats(
        0,
        median,
        total / row_count,
        math.sqrt(row_count * sum_squares - total**2) / row_count,
    )


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalingStats]:
    """Fit scaling statistics for all columns in two scans, skipping columns with no numeric values."""
    summaries = collect_column_summaries(unpivot_columns(df, columns))
    agg_row = df.selectExpr(
        "count(*) AS records", *starmap(_moments_sql, summaries.items())
    ).first()
    return {
        column: _build_scaling_stats(column, summaries[column], agg_row)
        for column in columns
        if column in summaries
    }


def fit_visit_scaling(
    visits: DataFrame, columns: Sequence[str] = MEASUREMENTS
) -> dict[str, ScalingStats]:
    """Fit scaling statistics for the measurements of cleaned visits and their derived flags in the same two scans."""
    visits = visits.withColumns(
        {column: expr(finite_or_null(f"DOUBLE({column})")) for column in columns}
    )
    summaries = collect_column_summaries(unpivot_columns(visits, columns))
    flagged_df = with_training_flags(
        visits, {column: summary.median for column, summary in summaries.items()}
    )
    grade_count_exprs = [
        f"array({', '.join(f'count_if({flag} >= {grade})' for grade in range(1, _MAX_MENTAL_GRADE + 1))}) AS {flag}"
        for flag in FLAGS
    ]
    agg_row = flagged_df.selectExpr(
        "count(*) AS records",
        *starmap(_moments_sql, summaries.items()),
        *grade_count_exprs,
    ).first()
    if not agg_row.records:
        return {}
    measurement_stats = {
        column: _build_scaling_stats(column, summaries[column], agg_row)
        for column in columns
        if column in summaries
    }
    return measurement_stats | {
        flag: _build_flag_scaling_stats(agg_row[flag], agg_row.records)
        for flag in FLAGS
    }


def apply_scaling(
    df: DataFrame, scaling_stats: Mapping[str, ScalingStats]
) -> DataFrame:
    """Replace each fitted column of ``df`` with its standardised values, leaving other columns unchanged."""

    def build_column_expr(name: str) -> str:
        if name not in scaling_stats:
            return name
        stats = scaling_stats[name]
        return f"{standardize_sql(name, stats.fill_value, stats.center, stats.spread)} AS {name}"

    return df.selectExpr(*map(build_column_expr, df.columns))


def scaling_to_table(
    spark: SparkSession, scaling_stats: Mapping[str, ScalingStats]
) -> DataFrame:
    schema = "feature string, missing bigint, fill_value double, center double, spread double"
    return create_local_dataframe(
        spark, [(feature, *stats) for feature, stats in scaling_stats.items()], schema
    )


def scaling_from_table(scaling_df: DataFrame) -> dict[str, ScalingStats]:
    rows = collect_bounded(
        scaling_df.select("feature", *ScalingStats._fields),
        MAX_FEATURES,
        "the saved scaling",
    )
    return {feature: ScalingStats(*values) for feature, *values in rows}
