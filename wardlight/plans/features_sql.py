"""Expected results of the feature queries, expressed in DuckDB SQL."""

from __future__ import annotations

from wardlight.plans.cleaning_sql import CLEANED_SUBQUERY, FLAGGED_SUBQUERY, render_each
from wardlight.plans.serving_sql import FORMS
from wardlight.schema import CLEAN_TEXTS, CODED_COLUMNS, FLAGS, MEASUREMENTS

_NUMERIC_FEATURES = MEASUREMENTS + FLAGS

NUMERIC_SCALING = f"""
WITH numbers AS (
    SELECT feature, x, median(x) OVER (PARTITION BY feature) AS fill_value
    FROM (SELECT {render_each(_NUMERIC_FEATURES, "@::DOUBLE AS @")} FROM {FLAGGED_SUBQUERY})
    UNPIVOT INCLUDE NULLS (x FOR feature IN ({render_each(_NUMERIC_FEATURES, "@")})))
SELECT feature, count(*) - count(x) AS missing, fill_value, avg(coalesce(x, fill_value)) AS center,
       stddev_pop(coalesce(x, fill_value)) AS spread
FROM numbers WHERE fill_value IS NOT NULL GROUP BY ALL"""

STANDARDIZED_MEASUREMENTS = f"""
SELECT record_id,
       {render_each(MEASUREMENTS, "(@ - avg(@) OVER ()) / coalesce(nullif(stddev_pop(@) OVER (), 0), 1) AS @")}
FROM (SELECT record_id, {render_each(MEASUREMENTS, "coalesce(@, median(@) OVER ()) AS @")} FROM {CLEANED_SUBQUERY})"""

VOCABULARY = f"""
SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS category_no,
       count(*) AS n
FROM {CLEANED_SUBQUERY} UNPIVOT (category FOR column_name IN ({render_each([*CODED_COLUMNS, *CLEAN_TEXTS], "@")}))
GROUP BY column_name, category"""

REQUEST_TEXT_SLOTS = f"""
WITH vocabulary AS ({VOCABULARY})
SELECT request_id, {render_each(CLEAN_TEXTS, "@")},
       {render_each(CLEAN_TEXTS, "(SELECT category_no FROM vocabulary WHERE column_name = '@' AND category = @) AS @_no")}
FROM {FORMS}"""

SYNONYM_CANDIDATES = f"""
WITH tokens AS (
    SELECT token, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(complaint_clean, '[a-z0-9]+')) AS token FROM {CLEANED_SUBQUERY} WHERE level >= 4)
    GROUP BY token),
related AS (
    SELECT DISTINCT lower(word.lemma) AS token, replace(other.lemma, '_', ' ') AS synonym
    FROM thesaurus word JOIN thesaurus other USING (sense_id))
SELECT token, occurrences,
       coalesce(list(synonym ORDER BY synonym) FILTER (lower(synonym) != token), []) AS synonyms
FROM tokens LEFT JOIN related USING (token) GROUP BY token, occurrences"""

DISTINCT_SLOTS = """
WITH cells AS (
    SELECT row_id, level, unnest(range(len(features)))::INT AS slot, unnest(features) AS x FROM feature_rows),
slots AS (
    SELECT slot, slot > min(slot) OVER (PARTITION BY whole) AS is_repeat
    FROM (SELECT slot, list(x + 0.0 ORDER BY row_id) AS whole FROM cells GROUP BY slot))
SELECT row_id, level, list(x ORDER BY slot) FILTER (NOT is_repeat) AS features,
       coalesce(list(slot ORDER BY slot) FILTER (is_repeat), []) AS dropped_slots
FROM cells JOIN slots USING (slot) GROUP BY row_id, level"""

FEATURE_ROUTING = """
SELECT *, CASE WHEN bool_or(is_text AND block = 'numeric') OVER version THEN 'text_in_numeric'
               WHEN NOT bool_or(is_text) OVER version THEN 'text_unused' ELSE 'ok' END AS verdict
FROM (SELECT prep_id, block, source_column, min(slot) AS first_slot, max(slot) AS last_slot, count(*) AS slots,
             source_column IN ('complaint_clean', 'diagnosis_clean') AS is_text
      FROM saved_slots GROUP BY prep_id, block, source_column)
WINDOW version AS (PARTITION BY prep_id)"""
