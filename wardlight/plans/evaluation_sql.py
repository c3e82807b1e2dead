"""Expected results of the evaluation queries, expressed in DuckDB SQL."""

from __future__ import annotations

from wardlight.plans.cleaning_sql import (
    CLEAN_TEXTS,
    CLINICAL_FLAGS,
    render_each,
    parse_number_sql,
)
from wardlight.plans.features_sql import DISTINCT_SLOTS
from wardlight.plans.serving_sql import ACTION_EXPR, apply_models_sql
from wardlight.schema import FLAGS, LEVELS

UNDER_TRIAGE_PREDICATE = "true_level <= 2 AND predicted_level >= 4"

OUTPUTS = """(
    SELECT *, coalesce(len(probs) = 5 AND len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = 5, false) AS sound,
           CASE WHEN sound THEN list_position(probs, list_max(probs))
                WHEN raw_label IS NOT NULL THEN least(5, greatest(1, raw_label)) END AS predicted_level
    FROM model_outputs)"""
EVALUABLE_OUTPUTS = f"(SELECT * FROM {OUTPUTS} WHERE true_level BETWEEN 1 AND 5 AND predicted_level IS NOT NULL)"
_OUTPUTS_WITH_SITE = f"(SELECT judged.*, site_id FROM {EVALUABLE_OUTPUTS} judged LEFT JOIN ed_visits USING (record_id))"

_CONFUSION_ROW = render_each(
    LEVELS, "count(*) FILTER (true_level = {0} AND predicted_level = @)"
)
CONFUSION_MATRIX_EXPR = (
    "[" + render_each(LEVELS, lambda level: f"[{_CONFUSION_ROW.format(level)}]") + "]"
)


def _per_level_metrics_sql(predictions: str, group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, level, count(*) FILTER (true_level = level) AS support,
               count(*) FILTER (predicted_level = level) AS predicted,
               count(*) FILTER (true_level = predicted_level) AS correct,
               coalesce(correct / nullif(predicted, 0), 0) AS precision,
               coalesce(correct / nullif(support, 0), 0) AS recall, 2 * correct / (support + predicted) AS f1
        FROM (SELECT *, unnest(list_distinct([true_level, predicted_level])) AS level FROM {predictions})
        GROUP BY {group_keys}, level)"""


def headline_metrics_sql(predictions: str, group_keys: str) -> str:
    return f"""(
        SELECT {group_keys}, sum(support)::BIGINT AS n, sum(correct) / n AS accuracy,
               avg(recall) FILTER (support > 0) AS balanced_accuracy, avg(f1) AS f1_macro,
               sum(f1 * support) / n AS f1_weighted,
               (n * sum(correct) - sum(support * predicted)) / nullif(n * n - sum(support * predicted), 0) AS kappa
        FROM {_per_level_metrics_sql(predictions, group_keys)} GROUP BY {group_keys})"""


def _metrics_with_under_triage_sql(predictions: str, group_keys: str) -> str:
    with_counts = f"(SELECT *, count(*) FILTER ({UNDER_TRIAGE_PREDICATE}) OVER (PARTITION BY {group_keys}) AS under_triaged FROM {predictions})"
    return (
        f"SELECT {group_keys}, n, accuracy, f1_weighted, kappa, under_triaged FROM "
        + headline_metrics_sql(with_counts, f"{group_keys}, under_triaged")
    )


def place(partition_clause: str = "") -> str:
    return f"(row_number() OVER ({partition_clause} ORDER BY round(f1_weighted, 9) DESC, model_name))::INT AS place"


PREDICTED_LEVELS = f"""
SELECT record_id, model_name, scored_at,
       CASE WHEN sound THEN 'probs' WHEN raw_label IS NOT NULL THEN 'label' ELSE 'none' END AS basis,
       predicted_level, IF(sound, list_max(probs), NULL) AS confidence
FROM {OUTPUTS}"""

INTERPRETATIONS = f"""
SELECT record_id, model_name, scored_at, predicted_level, string_split(label, ' - ')[1] AS title,
       substr(label, nullif(instr(label, ' - '), 0) + 3) AS explanation, {ACTION_EXPR} AS action
FROM {OUTPUTS} LEFT JOIN code_labels ON field = 'level' AND code = predicted_level
WHERE predicted_level IS NOT NULL"""

EXPORTED_PREDICTIONS = f"""
SELECT model_name, record_id, true_level, predicted_level, {render_each(LEVELS, "IF(sound, probs[@], NULL) AS prob_@")}
FROM {EVALUABLE_OUTPUTS}"""

CONFUSION_CELLS = f"""
SELECT model_name, true_level, predicted_level, counts[true_level][predicted_level] AS n,
       coalesce(n / nullif(list_sum(counts[true_level]), 0), 0) AS share, {UNDER_TRIAGE_PREDICATE} AS under_triage
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS predicted_level
      FROM (SELECT model_name, {CONFUSION_MATRIX_EXPR} AS counts, unnest([1, 2, 3, 4, 5]) AS true_level
            FROM {EVALUABLE_OUTPUTS} GROUP BY model_name))"""

CLASSIFICATION_REPORT = f"""
WITH levels AS {_per_level_metrics_sql(EVALUABLE_OUTPUTS, "model_name")}
SELECT model_name, level::VARCHAR AS entry, precision, recall, f1, support FROM levels
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM levels GROUP BY 1
UNION ALL
SELECT model_name, 'weighted avg', {render_each(("precision", "recall", "f1"), "sum(@ * support) / sum(support)")},
       sum(support)::BIGINT FROM levels GROUP BY 1
UNION ALL
SELECT model_name, 'accuracy', accuracy, accuracy, accuracy, n FROM {headline_metrics_sql(EVALUABLE_OUTPUTS, "model_name")}"""

MODEL_COMPARISON = (
    f"SELECT *, {place()} FROM {headline_metrics_sql(EVALUABLE_OUTPUTS, 'model_name')}"
)

METRICS_DOCUMENTS = f"""
SELECT model_name, accuracy, balanced_accuracy, f1_weighted, f1_macro, f1_per_class, confusion_matrix, report
FROM {headline_metrics_sql(EVALUABLE_OUTPUTS, "model_name")}
JOIN (SELECT model_name, {CONFUSION_MATRIX_EXPR} AS confusion_matrix FROM {EVALUABLE_OUTPUTS} GROUP BY 1) USING (model_name)
JOIN (SELECT model_name, [{render_each(LEVELS, "coalesce(max(f1) FILTER (entry = '@'), 0)")}] AS f1_per_class,
             list(struct_pack(entry, precision, recall, f1, support) ORDER BY entry) AS report
      FROM ({CLASSIFICATION_REPORT}) GROUP BY 1) USING (model_name)"""

CALIBRATION = f"""
SELECT model_name, level, len([1 FOR i IN range(1, 10) IF i * 0.1::DOUBLE < p])::INT AS bin, count(*) AS n,
       avg(p) AS mean_predicted, avg((true_level = level)::INT) AS fraction_positive
FROM (SELECT *, unnest(probs) AS p, unnest([1, 2, 3, 4, 5]) AS level FROM {EVALUABLE_OUTPUTS} WHERE sound) GROUP BY 1, 2, 3"""

SEVERE_CONFIDENCE = f"""
SELECT model_name, true_level, count(*) AS n, {render_each(LEVELS, "avg(probs[@]) AS mean_prob_@")}
FROM {EVALUABLE_OUTPUTS} WHERE sound AND true_level <= 2 GROUP BY ALL"""

GAP_DISTRIBUTION = f"""
SELECT model_name, gap, IF(gap > 0, 'under_triage', 'ok') AS verdict, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS share, count(*) FILTER ({UNDER_TRIAGE_PREDICATE}) AS dangerous
FROM (SELECT *, predicted_level - true_level AS gap FROM {EVALUABLE_OUTPUTS}) GROUP BY model_name, gap"""

MISSED_CASES = f"""
SELECT record_id, model_name, scored_at, true_level, predicted_level, predicted_level - true_level AS gap,
       site_id, chief_complain, {render_each(("age", "sbp", "hr", "rr", "saturation"), lambda c: f"{parse_number_sql(c)} AS {c}")}
FROM {EVALUABLE_OUTPUTS} LEFT JOIN ed_visits USING (record_id) WHERE {UNDER_TRIAGE_PREDICATE}"""

OBSERVED_CONFUSION = f"""
SELECT site_id, model_name, true_level, predicted_level, counts[true_level][predicted_level] AS n
FROM (SELECT *, unnest(seen) AS predicted_level
      FROM (SELECT *, unnest(seen) AS true_level
            FROM (SELECT site_id, model_name, {CONFUSION_MATRIX_EXPR} AS counts,
                         list_distinct(list(true_level) || list(predicted_level)) AS seen
                  FROM {_OUTPUTS_WITH_SITE} GROUP BY site_id, model_name)))"""

SITE_RANKING = f"SELECT *, {place('PARTITION BY site_id')} FROM ({_metrics_with_under_triage_sql(_OUTPUTS_WITH_SITE, 'site_id, model_name')})"

_RATINGS = f"""(
    SELECT model_name, true_level, unnest(['model', 'nurse']) AS rater,
           unnest([judged.predicted_level, {parse_number_sql("ktas_rn")}::INT]) AS predicted_level
    FROM {EVALUABLE_OUTPUTS} judged JOIN ed_visits USING (record_id) WHERE {parse_number_sql("ktas_rn")} IN (1, 2, 3, 4, 5))"""

RATER_COMPARISON = _metrics_with_under_triage_sql(_RATINGS, "model_name, rater")

_MISS_RATE_EXPRS = f"count(*) AS severe, count(*) FILTER ({UNDER_TRIAGE_PREDICATE}) AS under_triaged, under_triaged / severe AS rate"

MISSES_BY_FLAG = f"""
SELECT model_name, flag, grade > 0 AS raised, {_MISS_RATE_EXPRS}
FROM {EVALUABLE_OUTPUTS} JOIN (FROM ({CLINICAL_FLAGS}) UNPIVOT (grade FOR flag IN ({render_each(FLAGS, "@")}))) USING (record_id)
WHERE true_level <= 2 GROUP BY 1, 2, 3"""

MISSES_BY_COMPLAINT = f"""
SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY under_triaged DESC, complaint_clean) AS place
FROM (SELECT model_name, complaint_clean, {_MISS_RATE_EXPRS}
      FROM {EVALUABLE_OUTPUTS} JOIN ({CLEAN_TEXTS}) USING (record_id) WHERE true_level <= 2 GROUP BY 1, 2)
WHERE under_triaged > 0"""

MODEL_DIAGNOSTICS = f"""
SELECT model_name, true_level, count(*) AS n,
       [{render_each(LEVELS, "count(*) FILTER (predicted_level = @)")}] AS predicted_counts,
       count(*) FILTER ({UNDER_TRIAGE_PREDICATE}) AS under_triaged,
       IF(true_level <= 2, [{render_each(LEVELS, "avg(probs[@])")}], NULL) AS mean_probs
FROM ({apply_models_sql(f"({DISTINCT_SLOTS})")}) GROUP BY model_name, true_level"""
