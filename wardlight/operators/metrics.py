"""Classification metrics for any grouping of scored rows.

A single aggregation reduces each group to one row containing its confusion matrix. It uses map-side
partial aggregation, so skewed groups add no extra cost, and it supports streaming DataFrames. All
metrics are then derived as expressions over that row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from wardlight.functions import levels
from wardlight.functions.sql import literal
from wardlight.schema import LEVELS

CALIBRATION_BINS = 10
HEADLINE_METRICS = ("accuracy", "balanced_accuracy", "f1_weighted", "f1_macro")

_CLASS_METRICS = ("precision", "recall", "f1")
_CLASS_METRICS_SCHEMA = (
    "struct<precision: double, recall: double, f1: double, support: bigint>"
)
DOCUMENT_SCHEMA = f"""accuracy double, balanced_accuracy double, f1_weighted double, f1_macro double,
    f1_per_class map<string, double>, confusion_matrix array<array<bigint>>, report map<string, {_CLASS_METRICS_SCHEMA}>"""


def compute_confusion_matrices(
    scored: DataFrame, keys: Sequence[str] = (), amount: str = "1"
) -> DataFrame:
    """Compute each group's ``confusion`` matrix of ``true_level`` by ``predicted_level``, weighted by ``amount``."""
    cells_df = scored.selectExpr(
        *keys, f"{amount} AS amount", "10 * true_level + predicted_level AS cell"
    )
    row_exprs = (
        ", ".join(f"coalesce(sum(IF(cell = {t}{p}, amount, 0)), 0)" for p in LEVELS)
        for t in LEVELS
    )
    return cells_df.groupBy(*keys).agg(
        expr(f"array({', '.join(f'array({row})' for row in row_exprs)}) AS confusion")
    )


def _sum_over_classes_sql(term: str, zero: str = "0D") -> str:
    """Return SQL that sums ``term`` over each element ``c`` of the ``classes`` column."""
    return f"aggregate(classes, {zero}, (total, c) -> total + {term})"


def with_metrics(matrices_df: DataFrame) -> DataFrame:
    """Add ``n``, the ``HEADLINE_METRICS``, ``kappa`` and ``under_triaged`` to each ``confusion`` row.

    Also adds ``classes``, the counts and scores of each level present in the labels or predictions,
    and ``f1_per_class`` for all five levels. Per-class scores of 0/0 are reported as 0.
    """
    column_sum_sql = "aggregate(confusion, 0L, (total, other) -> total + other[k])"
    class_counts_sql = f"""transform(confusion, (counts, k) -> named_struct(
        'level', k + 1, 'correct', counts[k], 'predicted', {column_sum_sql},
        'support', aggregate(counts, 0L, (total, n) -> total + n)))"""
    class_metrics_sql = f"""transform({class_counts_sql}, c -> struct(c.level, c.correct, c.predicted, c.support,
        coalesce(try_divide(c.correct, c.predicted), 0D) AS precision,
        coalesce(try_divide(c.correct, c.support), 0D) AS recall,
        coalesce(try_divide(2 * c.correct, c.support + c.predicted), 0D) AS f1))"""
    # Multiply counts as exact integers so that chance-level agreement gives a kappa of exactly 0.
    decimal_type = "DECIMAL(38, 0)"
    under_triage_cells = [
        f"confusion[{t - 1}][{p - 1}]"
        for t in levels.SEVERE_LEVELS
        for p in levels.LOW_URGENCY_LEVELS
    ]
    return (
        matrices_df.selectExpr("*", f"{class_metrics_sql} AS all_classes")
        .selectExpr(
            "*", "filter(all_classes, c -> c.support + c.predicted > 0) AS classes"
        )
        .selectExpr(
            "*",
            f"{_sum_over_classes_sql('c.support', '0L')} AS n",
            f"{_sum_over_classes_sql('c.correct', '0L')} AS correct",
            f"{_sum_over_classes_sql(f'CAST(c.support AS {decimal_type}) * c.predicted', f'CAST(0 AS {decimal_type})')} AS by_chance",
        )
        .selectExpr(
            "* EXCEPT (all_classes, correct, by_chance)",
            "try_divide(correct, n) AS accuracy",
            f"try_divide({_sum_over_classes_sql('c.recall')}, {_sum_over_classes_sql('sign(c.support)')}) AS balanced_accuracy",
            f"try_divide({_sum_over_classes_sql('c.f1 * c.support')}, n) AS f1_weighted",
            f"try_divide({_sum_over_classes_sql('c.f1')}, size(classes)) AS f1_macro",
            f"""try_divide(DOUBLE(CAST(n AS {decimal_type}) * correct - by_chance),
                           DOUBLE(CAST(n AS {decimal_type}) * n - by_chance)) AS kappa""",
            f"{' + '.join(under_triage_cells)} AS under_triaged",
            "all_classes.f1 AS f1_per_class",
        )
    )


def summary(
    scored: DataFrame, keys: Sequence[str] = (), amount: str = "1"
) -> DataFrame:
    """Return one row per group with its confusion matrix and all metrics."""
    return with_metrics(compute_confusion_matrices(scored, keys, amount))


def rank_models(
    summaries_df: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank models into ``place`` by weighted F1, breaking ties by name. The window has only one row per model."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.round("f1_weighted", 9).desc(), "model_name"
    )
    return summaries_df.withColumn("place", row_number().over(window))


def explode_confusion_cells(
    matrices_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each matrix into its 25 cells, with each cell's ``share`` of the true level's ``support``."""
    return (
        matrices_df.selectExpr(*keep_cols, "posexplode(confusion) AS (row_no, counts)")
        .selectExpr("*", "posexplode(counts) AS (column_no, n)")
        .selectExpr(
            *keep_cols,
            "row_no + 1 AS true_level",
            "column_no + 1 AS predicted_level",
            "aggregate(counts, 0L, (total, count) -> total + count) AS support",
            "n",
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(n, support), 0D) AS share",
            f"{levels.IS_UNDER_TRIAGED} AS under_triage",
        )
    )


def explode_observed_cells(
    summaries_df: DataFrame, keep_cols: Sequence[str]
) -> DataFrame:
    """Explode each summary's matrix into cells, keeping only levels present in its labels or predictions."""
    is_observed = (
        "array_contains(seen, true_level) AND array_contains(seen, predicted_level)"
    )
    cells_df = explode_confusion_cells(
        summaries_df.selectExpr("*", "classes.level AS seen"), [*keep_cols, "seen"]
    )
    return cells_df.filter(is_observed).select(
        *keep_cols, "true_level", "predicted_level", "n"
    )


def _report_entries_sql() -> str:
    """Return SQL for a summary row's report entries: each level, then accuracy and the macro and weighted averages."""

    def overall_entry_sql(entry: str, score_template: str) -> str:
        scores_sql = ", ".join(
            f"{score_template.format(measure=metric)} AS {metric}"
            for metric in _CLASS_METRICS
        )
        return f"struct('{entry}' AS entry, {scores_sql}, n AS support)"

    return f"""concat(
        transform(classes, c -> struct(STRING(c.level) AS entry, c.precision, c.recall, c.f1, c.support)),
        array({overall_entry_sql("accuracy", "accuracy")},
              {overall_entry_sql("macro avg", f"try_divide({_sum_over_classes_sql('c.{measure}')}, size(classes))")},
              {overall_entry_sql("weighted avg", f"try_divide({_sum_over_classes_sql('c.{measure} * c.support')}, n)")}))"""


def build_classification_report(
    summaries_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and support per level, plus accuracy and both averages, one row per ``entry``."""
    return summaries_df.selectExpr(*keep_cols, f"inline({_report_entries_sql()})")


def build_metrics_documents(
    summaries_df: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert each summary to a nested ``DOCUMENT_SCHEMA`` document, keying F1 by level and the report by entry."""
    return summaries_df.selectExpr(
        *keep_cols,
        *HEADLINE_METRICS,
        f"map_from_arrays(CAST(array{LEVELS} AS ARRAY<STRING>), f1_per_class) AS f1_per_class",
        "confusion AS confusion_matrix",
        f"""map_from_entries(transform({_report_entries_sql()},
                e -> struct(e.entry, struct(e.precision, e.recall, e.f1, e.support)))) AS report""",
    )


def convert_document_maps_to_lists(documents_df: DataFrame) -> DataFrame:
    """Convert the map columns of metrics documents to arrays sorted by key."""
    return documents_df.withColumns(
        {
            "f1_per_class": expr("sort_array(map_entries(f1_per_class)).value"),
            "report": expr(
                """transform(sort_array(map_entries(report)), e -> struct(
                       e.key AS entry, e.value.precision, e.value.recall, e.value.f1, e.value.support))"""
            ),
        }
    )


def compute_calibration(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the mean predicted probability and the observed frequency per level and probability bin.

    Bins are right-closed, and their edges are double-precision multiples of the bin width.
    """
    bin_edges = (
        literal(i * (1 / CALIBRATION_BINS)) for i in range(1, CALIBRATION_BINS)
    )
    bin_index_sql = " + ".join(f"INT(p > {edge})" for edge in bin_edges)
    return (
        scored.selectExpr(*keys, "true_level", "posexplode(probs) AS (slot, p)")
        .groupBy(*keys, expr("slot + 1 AS level"), expr(f"{bin_index_sql} AS bin"))
        .agg(
            expr("count(*) AS n"),
            expr("avg(p) AS mean_predicted"),
            expr("count_if(true_level = slot + 1) / count(*) AS fraction_positive"),
        )
    )


def compute_severe_confidence(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the patient count ``n`` and mean predicted probabilities ``mean_probs`` per severe ``true_level``."""
    means_sql = ", ".join(f"avg(probs[{level - 1}])" for level in LEVELS)
    severe_df = scored.filter(f"{levels.IS_SEVERE} AND probs IS NOT NULL")
    return severe_df.groupBy(*keys, "true_level").agg(
        expr("count(*) AS n"), expr(f"array({means_sql}) AS mean_probs")
    )


def compute_gap_distribution(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count predictions and under-triaged cases by ``gap`` (predicted minus true level; positive is less urgent)."""
    gaps_df = scored.groupBy(*keys, expr("predicted_level - true_level AS gap")).agg(
        expr("count(*) AS n"), expr(f"count_if({levels.IS_UNDER_TRIAGED}) AS dangerous")
    )
    shares_df = gaps_df.withColumn(
        "share", col("n") / F.sum("n").over(Window.partitionBy(*keys))
    )
    return shares_df.selectExpr(
        *keys, "gap", f"{levels.verdict('gap')} AS verdict", "n", "share", "dangerous"
    )
