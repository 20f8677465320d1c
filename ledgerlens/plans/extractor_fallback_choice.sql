-- Per PDF: the extractor whose tables are kept, how many, and each extractor's error.
WITH r AS (SELECT DISTINCT path, extractor, error FROM extract_runs),
runs AS (
    SELECT path,
        max(CASE WHEN extractor = 'primary' THEN error END) AS primary_error,
        max(CASE WHEN extractor = 'fallback' THEN error END) AS fallback_error,
        bool_or(extractor = 'fallback') AS fallback_ran
    FROM r GROUP BY path
),
t AS (
    SELECT path, extractor, page, table_index, count(DISTINCT row_idx) AS n
    FROM doc_table_rows GROUP BY path, extractor, page, table_index
),
c AS (
    SELECT path,
        CASE WHEN bool_or(extractor = 'primary' AND n >= 2) THEN 'primary'
             WHEN bool_or(extractor = 'fallback' AND n >= 2) THEN 'fallback' END AS chosen
    FROM t GROUP BY path
),
k AS (
    SELECT c.path, c.chosen, CAST(count(t.path) AS INTEGER) AS tables_kept
    FROM c LEFT JOIN t ON t.path = c.path AND t.extractor = c.chosen AND t.n >= 2
    GROUP BY c.path, c.chosen
)
SELECT runs.path, k.chosen, CAST(coalesce(k.tables_kept, 0) AS INTEGER) AS tables_kept,
    primary_error, fallback_error, fallback_ran
FROM runs LEFT JOIN k USING (path)
