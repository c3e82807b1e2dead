"""Expected results of the queries on forms and saved models, expressed in DuckDB SQL."""

from __future__ import annotations

from wardlight.plans.cleaning_sql import (
    CLEANED_SUBQUERY,
    FORM_FLAG_EXPRS,
    TEXT_EXPRS,
    render_each,
)
from wardlight.schema import (
    CLEAN_TEXTS,
    CODED_COLUMNS,
    FLAGS,
    FORM_CATEGORICAL_COLUMNS,
    FORM_NUMERIC_COLUMNS,
    FORM_RANGES,
    MEASUREMENTS,
)

_FLAG_EXPRS = render_each(FLAGS, lambda flag: f"{FORM_FLAG_EXPRS[flag]} AS {flag}")
FORMS = f"(SELECT *, {_FLAG_EXPRS}, {TEXT_EXPRS} FROM (SELECT DISTINCT ON (request_id) * FROM triage_requests))"

REQUEST_FLAGS = f"SELECT request_id, {render_each(FLAGS, '@')} FROM {FORMS}"


def _code_lookup_sql(field: str) -> str:
    lookup_sql = f"(SELECT min(code) FROM code_labels WHERE field = '{field}' AND label = form.{field})"
    return (
        f"IF(form.arrival_mode = 'Other', 5, {lookup_sql})"
        if field == "arrival_mode"
        else lookup_sql
    )


_VALIDATION_CHECKS = {
    **{
        name: f"{name} BETWEEN {low} AND {high}"
        for name, (low, high) in FORM_RANGES.items()
    },
    **{
        name: f"{_code_lookup_sql(name)} IS NOT NULL"
        for name in FORM_CATEGORICAL_COLUMNS
    },
    **{name: f"{name} IS NOT NULL" for name in ("chief_complain", "diagnosis")},
}

VALIDATED_REQUESTS = f"""
SELECT request_id, len(list_distinct(faults)) = 0 AS accepted, list_sort(list_distinct(faults)) AS bad_fields
FROM (SELECT request_id, [{render_each(_VALIDATION_CHECKS, lambda name: f"IF({_VALIDATION_CHECKS[name]}, NULL, '{name}')")}] AS faults
      FROM {FORMS} form)"""


def _encode_fields_sql(*fields: str) -> str:
    return render_each(
        fields,
        lambda field: f"coalesce({_code_lookup_sql(field)}, 0)::BIGINT AS {field}",
    )


def _cast_bigint_sql(*columns: str) -> str:
    return render_each(columns, "coalesce(@, 0)::BIGINT AS @")


SERVING_RECORDS = f"""
SELECT request_id, {_encode_fields_sql("ed_group", "sex")}, {_cast_bigint_sql("age", "patients_per_hour")}, {_encode_fields_sql("arrival_mode")},
       IF(injury = 'Yes', 1, 0)::BIGINT AS injury, coalesce(chief_complain, '0') AS chief_complain,
       {_encode_fields_sql("mental", "pain")}, IF(form.pain = 'Yes', coalesce(nrs_pain, 0), 0)::BIGINT AS nrs_pain,
       {_cast_bigint_sql("sbp", "dbp", "hr", "rr")}, IF(NOT isnan(bt), bt, 0) AS bt, {_cast_bigint_sql("saturation")},
       3::BIGINT AS ktas_rn, coalesce(diagnosis, '0') AS diagnosis, 1::BIGINT AS disposition,
       3::BIGINT AS ktas_expert, 0::BIGINT AS error_group, 60::BIGINT AS stay_min,
       30::BIGINT AS ktas_duration_min, 0::BIGINT AS mistriage, complaint_clean, diagnosis_clean,
       {_cast_bigint_sql("critical_vitals", "moderate_pain", "severe_pain", "mental_severity", "cardiac_risk")},
       {_cast_bigint_sql("peds_resp_distress")}
FROM {FORMS} form"""

_MODE_TEMPLATE = "(SELECT @ FROM forms WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"

IMPUTED_REQUESTS = f"""
WITH forms AS {FORMS}
SELECT request_id, {render_each(FORM_CATEGORICAL_COLUMNS, f"coalesce(@, {_MODE_TEMPLATE}) AS @")},
       {render_each(FORM_NUMERIC_COLUMNS, "IF(isfinite(@::DOUBLE), @, avg(@) FILTER (isfinite(@::DOUBLE)) OVER ()) AS @")}
FROM forms"""

ONE_HOT_REQUESTS = f"""
WITH learned AS (
    SELECT field, category, first(category) OVER (PARTITION BY field ORDER BY count(*) DESC, category) AS fill
    FROM {CLEANED_SUBQUERY} UNPIVOT (category FOR field IN ({render_each(FORM_CATEGORICAL_COLUMNS, "@")})) GROUP BY field, category),
given AS (SELECT request_id, field, chosen
          FROM {FORMS} UNPIVOT INCLUDE NULLS (chosen FOR field IN ({render_each(FORM_CATEGORICAL_COLUMNS, "@")})))
SELECT request_id,
       list((coalesce(chosen, fill) = category)::INT ORDER BY list_position({list(FORM_CATEGORICAL_COLUMNS)}, field), category)
           AS encoded,
       (6 - list_sum(encoded))::INT AS unseen
FROM given JOIN learned USING (field) GROUP BY request_id"""

REQUEST_FEATURES = f"""
WITH sources AS (
    SELECT * REPLACE (IF(pain = 'Yes', nrs_pain, 0) AS nrs_pain,
                      IF(arrival_mode = 'Other', 'Unknown', arrival_mode) AS arrival_mode),
           'Discharge' AS disposition, 60 AS stay_min, 30 AS ktas_duration_min,
           (SELECT max(prep_id) FROM saved_slots) AS prep_id
    FROM {FORMS}),
cells AS (
    SELECT request_id, saved_slots.*,
           CASE source_column {render_each(MEASUREMENTS + FLAGS, "WHEN '@' THEN IF(NOT isnan(@::DOUBLE), @, fill_value)", " ")}
           END AS amount,
           CASE source_column {render_each([*CODED_COLUMNS, *CLEAN_TEXTS], "WHEN '@' THEN @", " ")} END AS word
    FROM sources JOIN saved_slots USING (prep_id))
SELECT request_id,
       list(coalesce(CASE block WHEN 'numeric' THEN (amount - center) / IF(spread = 0, 1, spread)
                                WHEN 'categorical' THEN (word = category)::DOUBLE END, 0) ORDER BY slot) AS features
FROM cells GROUP BY request_id"""

LATEST_USABLE_MODELS = """(
    SELECT model_name, artifact_id, entry_no::INT AS entry_no, entry.entry_key, entry.weights, entry.bias,
           len(entry.weights[1])::INT AS width
    FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no FROM saved_models)
    WHERE len(entry.bias) = 5 AND len(entry.weights) = 5 AND len(entry.weights[1]) >= 1
      AND len([1 FOR one IN entry.weights IF len(one) = len(entry.weights[1])]) = 5
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY saved_at DESC, artifact_id DESC,
        CASE entry.entry_key WHEN 'model' THEN 1 WHEN 'classifier' THEN 2 ELSE 3 END, entry_no) = 1)"""

RESOLVED_MODELS = f"""
SELECT model_name, versions, artifact_id IS NOT NULL AS usable, artifact_id, entry_no, entry_key, width
FROM (SELECT model_name, count(*) AS versions FROM saved_models GROUP BY ALL)
LEFT JOIN {LATEST_USABLE_MODELS} USING (model_name)"""

_SCORES_EXPR = "[bias[k] + list_sum([weights[k][i] * features[i] FOR i IN range(1, width + 1)]) FOR k IN range(1, 6)]"


def apply_models_sql(feature_matrix: str) -> str:
    return f"""
    SELECT model_name, row_id, level AS true_level, width < len(features) AS truncated,
           [power / list_sum(powers) FOR power IN powers] AS probs,
           list_position(scores, list_max(scores)) AS predicted_level
    FROM (SELECT *, [exp(score - list_max(scores)) FOR score IN scores] AS powers
          FROM (SELECT *, {_SCORES_EXPR} AS scores FROM {feature_matrix} JOIN {LATEST_USABLE_MODELS} ON width <= len(features)))"""


APPLIED_MODELS = apply_models_sql("feature_rows")

ACTION_EXPR = (
    "['immediate', 'immediate', 'priority', 'routine', 'routine'][predicted_level]"
)

SCORED_REQUESTS = f"""
WITH judged AS (
    SELECT request_id, artifact_id, {_SCORES_EXPR} AS scores,
           CASE WHEN NOT accepted THEN 'invalid' WHEN artifact_id IS NULL THEN 'no_model'
                WHEN width > len(features) THEN 'too_few_features' ELSE 'ok' END AS status
    FROM {FORMS} JOIN ({VALIDATED_REQUESTS}) USING (request_id) JOIN ({REQUEST_FEATURES}) USING (request_id)
    LEFT JOIN {LATEST_USABLE_MODELS} USING (model_name)),
scored AS (
    SELECT request_id, status, IF(status = 'ok', artifact_id, NULL) AS artifact_id,
           IF(status = 'ok', list_position(scores, list_max(scores)), NULL) AS predicted_level
    FROM judged)
SELECT scored.*, string_split(label, ' - ')[1] AS title, {ACTION_EXPR} AS action
FROM scored LEFT JOIN code_labels ON field = 'level' AND code = predicted_level"""
