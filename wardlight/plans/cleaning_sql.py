"""DuckDB reference SQL for the cleaning queries, plus SQL fragments shared with other modules."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from wardlight.schema import RAW_COLUMNS, CODED_COLUMNS, FLAGS, KEY_VITALS, MEASUREMENTS

_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"


def render_each(
    names: Iterable, template: str | Callable[[str], str], separator: str = ", "
) -> str:
    """Render ``template`` for each name and join the results. String templates use ``@`` as the placeholder."""
    return separator.join(
        template(name) if callable(template) else template.replace("@", str(name))
        for name in names
    )


def trim_sql(cell: str) -> str:
    return f"trim({cell}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_number_sql(cell: str) -> str:
    numeric_text = rf"regexp_extract(replace({trim_sql(cell)}, ',', '.'), '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')"
    return f"nullif(nullif(TRY_CAST({numeric_text} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def clean_text_sql(cell: str) -> str:
    stripped = f"regexp_replace(lower(coalesce({cell}, '')), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"
    return f"regexp_replace({stripped}, '[^a-z0-9{_WHITESPACE_CHARS}]', '', 'g')"


def _recode_label_sql(cell: str) -> str:
    label_lookup = f"(SELECT label FROM code_labels WHERE field = '{cell}' AND code = {parse_number_sql(f'raw.{cell}')})"
    return f"coalesce({label_lookup}, '{'Alert' if cell == 'mental' else 'Unknown'}') AS {cell}"


NUMBER_EXPRS = render_each(
    MEASUREMENTS, lambda cell: f"{parse_number_sql(cell)} AS {cell}"
)
LABEL_EXPRS = render_each(CODED_COLUMNS, _recode_label_sql)
TEXT_EXPRS = f"{clean_text_sql('chief_complain')} AS complaint_clean, {clean_text_sql('diagnosis')} AS diagnosis_clean"
ALL_LEVELS = "(SELECT range::INT AS level FROM range(1, 6))"


def clean_visits_sql(source: str, passthrough_columns: str) -> str:
    return f"""(SELECT {passthrough_columns}, {parse_number_sql("ktas_expert")}::INT AS level, {LABEL_EXPRS}, {NUMBER_EXPRS}, {TEXT_EXPRS}
                FROM {source} raw WHERE {parse_number_sql("ktas_expert")} IN (1, 2, 3, 4, 5))"""


def flag_visits_sql(source: str, window_spec: str = "") -> str:
    impute_exprs = render_each(
        KEY_VITALS, f"coalesce(@, median(@) OVER ({window_spec})) AS full_@"
    )
    return f"""(SELECT *,
        coalesce(full_sbp < 90 OR full_saturation < 90 OR full_hr > 130 OR full_rr > 30, false)::INT
            AS critical_vitals,
        CASE mental WHEN 'Agitated' THEN 1 WHEN 'Verbal Response' THEN 1 WHEN 'Pain Response' THEN 2
                    WHEN 'Unresponsive' THEN 3 ELSE 0 END AS mental_severity,
        coalesce(age < 5 AND (full_rr > 40 OR full_saturation < 92), false)::INT AS peds_resp_distress,
        coalesce(age > 50 AND complaint_clean LIKE '%chest pain%', false)::INT AS cardiac_risk,
        coalesce(nrs_pain >= 8, false)::INT AS severe_pain,
        coalesce(nrs_pain >= 4 AND nrs_pain < 8, false)::INT AS moderate_pain
        FROM (SELECT *, {impute_exprs} FROM {source}))"""


FORM_FLAG_EXPRS = {
    "critical_vitals": """coalesce(sbp < 90 OR sbp > 180 OR dbp < 60 OR dbp > 120 OR hr < 40 OR hr > 130
        OR rr < 8 OR rr > 30 OR saturation < 90 OR (NOT isnan(bt) AND (bt < 35 OR bt > 39)), false)::INT""",
    "mental_severity": """CASE WHEN mental = 'Unresponsive' THEN 1
        WHEN mental IN ('Verbal Response', 'Pain Response') THEN 2 ELSE 0 END""",
    "peds_resp_distress": "coalesce(rr > 40 AND age < 5, false)::INT",
    "cardiac_risk": """coalesce(lower(chief_complain) LIKE '%chest pain%'
        OR lower(diagnosis) LIKE '%myocardial%', false)::INT""",
    "severe_pain": "coalesce(nrs_pain >= 7, false)::INT",
    "moderate_pain": "coalesce(nrs_pain BETWEEN 4 AND 6, false)::INT",
}

CLEANED_SUBQUERY = clean_visits_sql("ed_visits", "record_id")
FLAGGED_SUBQUERY = flag_visits_sql(CLEANED_SUBQUERY)

PARSED_MEASUREMENTS = f"SELECT record_id, {NUMBER_EXPRS} FROM ed_visits"
RECODED_CATEGORIES = f"SELECT record_id, {LABEL_EXPRS} FROM ed_visits raw"
CLEAN_TEXTS = f"SELECT record_id, {TEXT_EXPRS} FROM ed_visits"
CLEAN_VISITS = f"SELECT * FROM {CLEANED_SUBQUERY}"
CLINICAL_FLAGS = (
    f"SELECT record_id, level, {render_each(FLAGS, '@')} FROM {FLAGGED_SUBQUERY}"
)

LABEL_LOSSES = f"""
SELECT site_id, count(*) AS records, count(*) FILTER (x IN (1, 2, 3, 4, 5)) AS kept,
       count(*) FILTER (x IS NULL) AS no_label, count(*) FILTER (x NOT IN (1, 2, 3, 4, 5)) AS bad_label,
       kept / records AS kept_share
FROM (SELECT site_id, {parse_number_sql("ktas_expert")} AS x FROM ed_visits) GROUP BY site_id"""

MEASUREMENT_GAPS = f"""
WITH cells AS (
    SELECT site_id, measurement, cell, {parse_number_sql("cell")} AS x
    FROM ed_visits UNPIVOT INCLUDE NULLS (cell FOR measurement IN ({render_each(MEASUREMENTS, "@")}))
    WHERE {parse_number_sql("ktas_expert")} IN (1, 2, 3, 4, 5))
SELECT site_id, measurement, count(*) AS records, count(*) - count(cell) AS null_cells,
       count(cell) - count(x) AS unreadable, median(x) AS site_median, any_value(overall) AS overall_median
FROM (SELECT *, median(x) OVER (PARTITION BY measurement) AS overall FROM cells) GROUP BY ALL"""

CURRENT_VISITS = f"""
SELECT visit_id, record_id, site_id, updated_at, {render_each(RAW_COLUMNS, "@")} FROM ed_visits WHERE visit_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1"""

FILLED_VITALS = f"""
SELECT record_id, {render_each(KEY_VITALS, "full_@ AS @")},
       {render_each(KEY_VITALS, "(v.@ IS NULL AND full_@ IS NOT NULL)::INT", " + ")} AS filled
FROM {FLAGGED_SUBQUERY} v"""

FLAG_PREVALENCE = f"WITH visits AS {FLAGGED_SUBQUERY} " + render_each(
    FLAGS,
    f"""SELECT level, '@' AS flag, count(record_id) AS records, count(*) FILTER (@ > 0) AS flagged,
               flagged / nullif(records, 0) AS share
        FROM {ALL_LEVELS} LEFT JOIN visits USING (level) GROUP BY level""",
    " UNION ALL ",
)

RULE_DISAGREEMENT = (
    f"WITH visits AS {flag_visits_sql(clean_visits_sql('ed_visits', 'chief_complain, diagnosis'))} "
    + render_each(
        FLAGS,
        lambda flag: f"""
        SELECT '{flag}' AS flag, {flag} AS training_value, {FORM_FLAG_EXPRS[flag]} AS serving_value, count(*) AS n,
               count(*) / (SELECT count(*) FROM visits) AS share
        FROM visits GROUP BY 2, 3""",
        " UNION ALL ",
    )
)
