"""Expected results of the file ingestion queries, expressed in DuckDB SQL."""

from __future__ import annotations

from wardlight.functions.flags import TRAINING_FLAG_INPUTS
from wardlight.plans.cleaning_sql import (
    clean_visits_sql,
    render_each,
    flag_visits_sql,
    parse_number_sql,
    trim_sql,
)
from wardlight.schema import RAW_COLUMNS, FLAGS, CSV_HEADERS
from wardlight.sources.visit_files import MISSING_MARKERS

_LATIN_1_DECODE_EXPR = "array_to_string([chr(('0x' || pair)::INT) FOR pair IN regexp_extract_all(hex(content), '..')], '')"
_DECODED_TEXT_EXPR = rf"coalesce(regexp_replace(try(decode(content)), '^\x{{FEFF}}', ''), {_LATIN_1_DECODE_EXPR})"
_SPLIT_FIELDS_EXPR = """[CASE WHEN regexp_full_match(field, '"([^"]|"")*"') THEN replace(field[2:-2], '""', '"') ELSE field END
              FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^;]*);', 1)]"""

FILES = rf"""(
    SELECT file_id, encoding, lines[1] AS header, lines[2:] AS lines,
           coalesce(list_has_all(header, ['KTAS_expert', 'Chief_complain', 'Diagnosis in ED']), false) AS accepted
    FROM (SELECT file_id, IF(try(decode(content)) IS NULL, 'ISO-8859-1', 'UTF-8') AS encoding,
                 [{_SPLIT_FIELDS_EXPR} FOR line IN regexp_split_to_array({_DECODED_TEXT_EXPR}, '\r?\n') IF line != ''] AS lines
          FROM visit_files))"""

LINES = f"(SELECT file_id, accepted, header, unnest(lines) AS fields FROM {FILES})"


def _null_if_missing_sql(field_expr: str) -> str:
    return f"CASE WHEN {field_expr} NOT IN {MISSING_MARKERS} THEN {field_expr} END"


def _extract_cell_sql(cell: str) -> str:
    return f"{_null_if_missing_sql(f'fields[list_position(header, {CSV_HEADERS[cell]!r})]')} AS {cell}"


LINE_CELLS = f"(SELECT *, {render_each(RAW_COLUMNS, _extract_cell_sql)} FROM {LINES} WHERE len(fields) <= len(header))"
ACCEPTED_CELLS = f"(SELECT * FROM {LINE_CELLS} WHERE accepted)"

RAW_VISITS = f"SELECT file_id, {render_each(RAW_COLUMNS, '@')} FROM {ACCEPTED_CELLS}"

FILE_AUDIT = f"""
SELECT file_id, encoding,
       len([name FOR name IN {list(CSV_HEADERS.values())} IF NOT coalesce(list_contains(header, name), false)])::INT
           AS absent_columns,
       len(lines) AS data_lines,
       len([1 FOR fields IN lines IF len(fields) > len(header)]) AS long_lines,
       len([1 FOR fields IN lines IF len(fields) < len(header)]) AS short_lines,
       coalesce(n, 0) AS labelled_lines,
       CASE WHEN header IS NULL THEN 'empty' WHEN NOT accepted THEN 'missing_column'
            WHEN labelled_lines = 0 THEN 'no_valid_rows' ELSE 'ok' END AS status
FROM {FILES} LEFT JOIN (
    SELECT file_id, count(*) AS n FROM {LINE_CELLS} WHERE {parse_number_sql("ktas_expert")} IN (1, 2, 3, 4, 5) GROUP BY ALL
) USING (file_id)"""

COLUMN_TYPES = rf"""
WITH columns AS (SELECT file_id, unnest(range(len(header))) AS place, unnest(header) AS column_name FROM {FILES}),
cells AS (
    SELECT file_id, place, column_name, fields, {_null_if_missing_sql("fields[place + 1]")} AS cell
    FROM columns LEFT JOIN {LINE_CELLS} USING (file_id))
SELECT file_id, place::INT AS column_no, column_name, count(fields) - count(cell) AS missing,
       CASE WHEN count(fields) = 0 THEN 'text'
            WHEN count(*) FILTER (regexp_full_match({trim_sql("cell")}, '[+-]?\d+')) = count(*) THEN 'integer'
            WHEN count({parse_number_sql("cell")}) FILTER (cell NOT LIKE '%,%') = count(cell) THEN 'float'
            ELSE 'text' END AS inferred_type
FROM cells GROUP BY file_id, place, column_name"""


def _flag_count_sql(flag: str) -> str:
    required_headers = [CSV_HEADERS[column] for column in TRAINING_FLAG_INPUTS[flag]]
    return f"count(*) FILTER ({flag} > 0 AND list_has_all(header, {required_headers})) AS {flag}"


FLAG_COUNTS = f"""
SELECT file_id, count(*) AS n, {render_each(FLAGS, _flag_count_sql)}
FROM {flag_visits_sql(clean_visits_sql(ACCEPTED_CELLS, "file_id, header"), "PARTITION BY file_id")} GROUP BY file_id"""
