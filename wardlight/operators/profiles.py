"""Data-quality profiles of the raw visit records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardlight.functions import numbers
from wardlight.functions.flags import FORM_RULES
from wardlight.functions.sql import map_lookup
from wardlight.operators.cleaning import (
    build_clean_text_exprs,
    filter_labelled,
    build_parse_exprs,
)
from wardlight.operators.quantiles import (
    compute_group_medians,
    unpivot_columns,
    collect_column_summaries,
)
from wardlight.schema import CLEAN_TEXTS, FLAGS, LABEL_COLUMN, LEVELS, MEASUREMENTS
from wardlight.session import run_in_parallel, materialize

# The rank error of an approximate median is about 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000
# An HLL sketch with 2^14 registers is nearly exact at low cardinality and has about 0.8% error at high cardinality.
DISTINCT_SKETCH_BITS = 14


def count_label_losses(visits_df: DataFrame) -> DataFrame:
    """Count the records per hospital that pass the label filter or are dropped for a missing or invalid label."""
    return (
        visits_df.selectExpr(
            "site_id", f"{numbers.parse_number(LABEL_COLUMN)} AS label"
        )
        .groupBy("site_id")
        .agg(
            expr("count(*) AS records"),
            expr(f"count_if(label IN {LEVELS}) AS kept"),
            expr("count_if(label IS NULL) AS no_label"),
        )
        .selectExpr(
            "*",
            "records - kept - no_label AS bad_label",
            "kept / records AS kept_share",
        )
    )


def profile_missing_measurements(visits_df: DataFrame) -> DataFrame:
    """Count the values to be imputed per hospital and measurement, alongside the site and overall medians.

    Raw values are pre-aggregated, so the input is scanned once and each distinct string is parsed once.
    """
    group_cols = ["site_id", "column_name"]
    raw_counts_df = (
        unpivot_columns(filter_labelled(visits_df), MEASUREMENTS, ["site_id"])
        .groupBy(*group_cols, "value")
        .count()
    )
    values_df = materialize(
        raw_counts_df.selectExpr(
            *group_cols,
            "value IS NULL AS is_null",
            f"{numbers.parse_number('value')} AS value",
            "count AS times",
        )
    )
    overall_summaries, site_medians_df = run_in_parallel(
        visits_df.sparkSession,
        [
            lambda: collect_column_summaries(values_df),
            lambda: compute_group_medians(values_df, group_cols),
        ],
    )
    overall_medians = {
        column: summary.median for column, summary in overall_summaries.items()
    }
    return (
        values_df.unionByName(
            site_medians_df.select(*group_cols, "median"), allowMissingColumns=True
        )
        .groupBy("site_id", col("column_name").alias("measurement"))
        .agg(
            expr("sum(times) AS records"),
            expr("sum(IF(is_null, times, 0)) AS null_cells"),
            expr("sum(IF(value IS NULL AND NOT is_null, times, 0)) AS unreadable"),
            expr("max(median) AS site_median"),
        )
        .selectExpr(
            "*",
            f"{map_lookup('measurement', overall_medians, 'DOUBLE')} AS overall_median",
        )
    )


def approximate_medians(visits_df: DataFrame) -> DataFrame:
    """Compute each measurement's count and approximate median in a single scan using mergeable sketches."""
    estimates_sql = ", ".join(
        f"""struct('{name}' AS measurement, count({name}) AS n,
                   approx_percentile({name}, 0.5, {MEDIAN_ACCURACY}) AS median_estimate)"""
        for name in MEASUREMENTS
    )
    parsed_df = filter_labelled(visits_df).selectExpr(*build_parse_exprs())
    return parsed_df.selectExpr(f"array({estimates_sql}) AS estimates").selectExpr(
        "inline(estimates)"
    )


def approximate_text_counts(visits_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct cleaned texts per hospital, and overall by merging the HLL sketches."""
    texts_df = unpivot_columns(
        filter_labelled(visits_df).selectExpr("site_id", *build_clean_text_exprs()),
        list(CLEAN_TEXTS),
        ["site_id"],
    )
    # Hash the texts first because the sketch ignores empty strings.
    sketches_df = texts_df.groupBy("site_id", "column_name").agg(
        expr("count(*) AS records"),
        expr(f"hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS}) AS sketch"),
    )
    return (
        sketches_df.selectExpr(
            "stack(2, 'site', site_id, 'all', NULL) AS (scope, site_id)",
            "column_name",
            "records",
            "sketch",
        )
        .groupBy("scope", "site_id", "column_name")
        .agg(
            expr("sum(records) AS records"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def compute_flag_prevalence(flagged_df: DataFrame) -> DataFrame:
    """Compute the count and share of flagged records per level and flag, including zero counts."""
    per_level_df = flagged_df.groupBy("level").agg(
        expr("count(*) AS records"),
        *(expr(f"count_if({flag} > 0) AS {flag}") for flag in FLAGS),
    )
    all_levels_df = flagged_df.sparkSession.range(
        LEVELS[0], LEVELS[-1] + 1, numPartitions=1
    ).selectExpr("INT(id) AS level")
    counts_df = all_levels_df.join(per_level_df, "level", "left").fillna(0)
    return unpivot_columns(counts_df, FLAGS, ["level", "records"]).selectExpr(
        "level",
        "column_name AS flag",
        "records",
        "value AS flagged",
        "try_divide(value, records) AS share",
    )


def crosstab_flag_rules(flagged_df: DataFrame) -> DataFrame:
    """Cross-tabulate each training flag against its serving (form) rule. Requires the raw text columns."""
    stack_args = ", ".join(
        f"'{flag}', {flag}, {rule}" for flag, rule in FORM_RULES.expressions().items()
    )
    counts_df = (
        flagged_df.selectExpr(
            f"stack({len(FLAGS)}, {stack_args}) AS (flag, training_value, serving_value)"
        )
        .groupBy("flag", "training_value", "serving_value")
        .agg(expr("count(*) AS n"))
    )
    return counts_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy("flag"))
    )
