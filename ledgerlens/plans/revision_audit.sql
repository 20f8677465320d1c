-- Entity-months with two or more typed monthly rows: the winner and whether the copies differ.
WITH r AS (
    SELECT *, regexp_extract(path, '[^/]*$') AS file_name FROM {{monthly_sheet_rows}}
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_code, report_month ORDER BY file_name, path, row_idx) AS rn,
        count(*) OVER (PARTITION BY entity_code, report_month) AS n
    FROM r
)
SELECT entity_code, report_month,
    count(*) AS n_copies,
    count(DISTINCT path) AS n_files,
    max(CASE WHEN rn = 1 THEN path END) AS winner_path,
    min(landed_at) AS first_landed_at,
    max(CASE WHEN rn = 1 THEN landed_at END) AS winner_landed_at,
    count(DISTINCT (banks_live, volume_mn, value_cr)) > 1 AS values_differ
FROM ranked
WHERE n >= 2
GROUP BY entity_code, report_month
