-- Per entity: span of its monthly series and the calendar months missing inside it.
WITH m AS (SELECT entity_code, report_month FROM {{upi_monthly_master}}),
s AS (
    SELECT entity_code, min(report_month) AS first_month, max(report_month) AS last_month, count(*) AS months_present
    FROM m GROUP BY entity_code
),
cal AS (
    SELECT entity_code, CAST(unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH)) AS DATE) AS mon FROM s
),
missing AS (
    SELECT c.entity_code, list(c.mon ORDER BY c.mon) AS missing_months
    FROM cal c LEFT JOIN m ON m.entity_code = c.entity_code AND m.report_month = c.mon
    WHERE m.report_month IS NULL
    GROUP BY c.entity_code
)
SELECT s.entity_code, s.first_month, s.last_month, s.months_present,
    CAST(coalesce(len(missing_months), 0) AS INTEGER) AS months_missing,
    coalesce(missing_months, CAST([] AS DATE[])) AS missing_months
FROM s LEFT JOIN missing USING (entity_code)
