"""Brute-force DuckDB SQL reference implementations of some of the named queries."""

_WORDS_CTE = r"""
    split AS (
        SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
"""

REPEATED_PASSAGES = f"""
    WITH {_WORDS_CTE},
    windows AS (
        SELECT *, count(*) OVER ahead AS width, string_agg(word, ' ') OVER ahead AS passage
        FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    ),
    judged AS (
        SELECT *, width = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeated
        FROM windows
    ),
    covered AS (
        SELECT doc_id, place, word,
            bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
        FROM judged
    )
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

_NORMALIZED_WORDS = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )
"""

BENCHMARK_OVERLAP = f"""
    WITH items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
    docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
    ngrams AS (
        SELECT item_id, least(len(words), 13) AS width,
            unnest([array_to_string(words[i:i + 12], ' ') FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
        FROM items WHERE len(words) > 0
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
    windows AS (
        SELECT doc_id, place, width, string_agg(word, ' ') OVER (
            PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
        ) AS passage
        FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM ngrams)) AS width FROM placed)
    ),
    hits AS (
        SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(place, place + width)) AS place
        FROM windows JOIN ngrams USING (width, passage)
    )
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words
"""
