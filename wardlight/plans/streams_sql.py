"""Expected contents of each stream's output table after all input is processed, expressed in DuckDB SQL."""

from __future__ import annotations

from wardlight.plans.cleaning_sql import (
    ALL_LEVELS,
    CURRENT_VISITS,
    clean_visits_sql,
    parse_number_sql,
)
from wardlight.plans.evaluation_sql import (
    CONFUSION_MATRIX_EXPR,
    EVALUABLE_OUTPUTS,
    UNDER_TRIAGE_PREDICATE,
    headline_metrics_sql,
)
from wardlight.plans.files_sql import ACCEPTED_CELLS
from wardlight.plans.serving_sql import SCORED_REQUESTS
from wardlight.plans.training_sql import BEST_TRIALS

SCORED_FORMS = f"""
SELECT * FROM (SELECT DISTINCT request_id, submitted_at FROM triage_requests)
JOIN ({SCORED_REQUESTS}) USING (request_id)"""

INGESTED_VISITS = f"SELECT * FROM {clean_visits_sql(ACCEPTED_CELLS, 'file_id')}"

CURRENT_CLASS_WEIGHTS = f"""
SELECT level, count(visit_id) AS n, sum(count(visit_id)) OVER () / nullif(5 * count(visit_id), 0) AS weight
FROM {ALL_LEVELS} LEFT JOIN ({CURRENT_VISITS}) ON level = {parse_number_sql("ktas_expert")} GROUP BY level"""

RUNNING_METRICS = f"""
SELECT model_name, n, confusion, accuracy, f1_macro, f1_weighted, kappa FROM {headline_metrics_sql(EVALUABLE_OUTPUTS, "model_name")}
JOIN (SELECT model_name, {CONFUSION_MATRIX_EXPR} AS confusion FROM {EVALUABLE_OUTPUTS} GROUP BY 1) USING (model_name)"""

DAILY_UNDER_TRIAGE = f"""
SELECT model_name, make_timestamp(epoch_us(scored_at))::DATE AS day, count(*) AS n,
       count(*) FILTER (true_level <= 2) AS severe, count(*) FILTER ({UNDER_TRIAGE_PREDICATE}) AS under_triaged,
       under_triaged / nullif(severe, 0) AS rate
FROM {EVALUABLE_OUTPUTS} GROUP BY 1, 2"""

RUNNING_BEST_TRIALS = f"SELECT search_id, trials, best_trial_id, best_trial_no, best_f1 FROM ({BEST_TRIALS})"
