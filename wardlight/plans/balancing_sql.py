"""DuckDB reference SQL for the class count and nearest-neighbour queries."""

from __future__ import annotations

from wardlight.plans.cleaning_sql import (
    ALL_LEVELS,
    CLEANED_SUBQUERY,
    clean_visits_sql,
    parse_number_sql,
)
from wardlight.plans.files_sql import LINE_CELLS

CLASS_WEIGHTS = f"""
SELECT level, n, n / nullif(sum(n) OVER (), 0) AS share, sum(n) OVER () / nullif(5 * n, 0) AS weight
FROM (SELECT level, count(record_id) AS n FROM {ALL_LEVELS} LEFT JOIN {CLEANED_SUBQUERY} USING (level) GROUP BY level)"""

WEIGHTED_ROWS = """
SELECT row_id, level, level - 1 AS label,
       count(*) OVER () / (count(DISTINCT level) OVER () * count(*) OVER (PARTITION BY level)) AS weight, features
FROM feature_rows"""

SITE_TARGETS = f"""
WITH sites AS (SELECT site_id, list(level) AS seen FROM {clean_visits_sql("ed_visits", "site_id")} GROUP BY site_id)
SELECT site_id, level, len([1 FOR other IN seen IF other = level]) AS n,
       CASE level WHEN 1 THEN least(300, 3 * n) WHEN 2 THEN least(600, 2 * n) WHEN 5 THEN greatest(n, 500)
                  ELSE n END AS target,
       CASE WHEN target < n THEN 'would_shrink' WHEN target > n AND n < 3 THEN 'too_few' ELSE 'ok' END AS status,
       IF(status = 'ok', target - n, 0) AS to_add
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS level FROM sites)"""

# Brute-force self-join, so only suitable for test-sized tables.
NEAREST_NEIGHBORS = """
SELECT row_id, (row_number() OVER (PARTITION BY row_id ORDER BY distance, neighbor_id))::INT AS neighbor_no,
       level, neighbor_id, distance
FROM (SELECT own.row_id, level, other.row_id AS neighbor_id, list_distance(own.features, other.features) AS distance
      FROM feature_rows own JOIN feature_rows other USING (level)
      WHERE level IN (1, 2, 5) AND own.row_id != other.row_id)
QUALIFY neighbor_no <= 2"""

LEVEL_DISTRIBUTION = f"""
SELECT level, count(file_id) AS n_raw, count(*) FILTER (accepted) AS n_cleaned,
       CASE WHEN n_cleaned < 3 THEN n_cleaned WHEN level = 1 THEN 3 * n_cleaned WHEN level = 2 THEN 2 * n_cleaned
            WHEN level = 5 THEN greatest(n_cleaned, 500) ELSE n_cleaned END AS n_balanced
FROM {ALL_LEVELS} LEFT JOIN {LINE_CELLS} ON level = {parse_number_sql("ktas_expert")} GROUP BY level"""
