"""Join model outputs to visits to analyse under-triage by case, site, rater, flag and complaint.

Outputs are pre-aggregated per record before the join to the visit table, so a frequently scored record
contributes only a few rows and never becomes a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from wardlight.functions import levels, numbers, text
from wardlight.operators import metrics
from wardlight.operators.cleaning import build_parse_exprs
from wardlight.operators.ordering import with_row_number
from wardlight.operators.quantiles import unpivot_columns
from wardlight.schema import FLAGS

CASE_MEASUREMENTS = ("age", "sbp", "hr", "rr", "saturation")


def _count_per_record(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy(
        "record_id", "model_name", "true_level", "predicted_level"
    ).agg(expr("count(*) AS times"))


def _count_severe_per_record(predictions: DataFrame) -> DataFrame:
    return _count_per_record(predictions.filter(levels.IS_SEVERE))


def _compute_miss_rates(severe_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    miss_count_sql = f"sum(IF({levels.IS_UNDER_TRIAGED}, times, 0)) AS under_triaged"
    counts_df = severe_df.groupBy(*keys).agg(
        expr("sum(times) AS severe"), expr(miss_count_sql)
    )
    return counts_df.selectExpr("*", "under_triaged / severe AS rate")


def find_missed_cases(predictions: DataFrame, visits: DataFrame) -> DataFrame:
    """Return predictions that rated a severe patient as low urgency, with visit details where available."""
    missed_df = predictions.filter(levels.IS_UNDER_TRIAGED).selectExpr(
        "record_id",
        "model_name",
        "scored_at",
        "true_level",
        "predicted_level",
        "predicted_level - true_level AS gap",
    )
    details_df = visits.select(
        "record_id", "site_id", "chief_complain", *CASE_MEASUREMENTS
    )
    joined_df = missed_df.join(details_df, "record_id", "left")
    return joined_df.selectExpr(
        *missed_df.columns,
        "site_id",
        "chief_complain",
        *build_parse_exprs(CASE_MEASUREMENTS),
    )


def summarize_by_site(predictions: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute metrics per model and site; records with no matching visit are grouped under a null site."""
    joined_df = _count_per_record(predictions).join(
        visits.select("record_id", "site_id"), "record_id", "left"
    )
    return metrics.summary(joined_df, ["site_id", "model_name"], "times")


def summarize_by_rater(predictions: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute metrics for each model and for the triage nurses on the same patients."""
    nurse_df = visits.selectExpr(
        "record_id", f"{numbers.level('ktas_rn')} AS nurse_level"
    )
    joined_df = _count_per_record(predictions).join(
        nurse_df.filter("nurse_level IS NOT NULL"), "record_id"
    )
    ratings_df = joined_df.selectExpr(
        "model_name",
        "true_level",
        "times",
        "stack(2, 'model', predicted_level, 'nurse', nurse_level) AS (rater, predicted_level)",
    )
    return metrics.summary(ratings_df, ["model_name", "rater"], "times")


def compute_miss_rates_by_flag(
    predictions: DataFrame, flagged_visits: DataFrame
) -> DataFrame:
    """Compute each model's under-triage rate for severe patients with and without each clinical flag."""
    severe_df = _count_severe_per_record(predictions)
    joined_df = severe_df.join(flagged_visits.select("record_id", *FLAGS), "record_id")
    per_flag_df = unpivot_columns(joined_df, FLAGS, severe_df.columns).selectExpr(
        "*", "column_name AS flag", "value > 0 AS raised"
    )
    return _compute_miss_rates(per_flag_df, ["model_name", "flag", "raised"])


def rank_complaints_by_misses(predictions: DataFrame, visits: DataFrame) -> DataFrame:
    """Rank complaints by under-triage count for each model, excluding complaints with no misses."""
    joined_df = _count_severe_per_record(predictions).join(
        visits.select("record_id", "chief_complain"), "record_id"
    )
    cleaned_df = joined_df.selectExpr(
        "*", f"{text.normalize_text('chief_complain')} AS complaint_clean"
    )
    missed_df = _compute_miss_rates(
        cleaned_df, ["model_name", "complaint_clean"]
    ).filter("under_triaged > 0")
    return with_row_number(
        missed_df, ["model_name"], [desc("under_triaged"), "complaint_clean"], "place"
    )
