-- Per payment-system workbook with a parsed month: landing lag after the month ended, and
-- whether an earlier file of the same entity and month exists.
WITH f AS (
    SELECT p.path, p.entity_code, p.report_month,
        (SELECT min(landed_at) FROM workbook_cells w WHERE w.path = p.path) AS landed_at
    FROM {{sheet_month_parse}} p
    WHERE p.report_month IS NOT NULL
)
SELECT path, entity_code, report_month, landed_at,
    CAST(epoch_us(landed_at) - epoch_us(CAST(report_month + INTERVAL 1 MONTH AS TIMESTAMP)) AS DOUBLE) / 86400000000.0 AS lag_days,
    EXISTS (
        SELECT 1 FROM f g
        WHERE g.entity_code = f.entity_code AND g.report_month = f.report_month
          AND (g.landed_at < f.landed_at OR (g.landed_at = f.landed_at AND g.path < f.path))
    ) AS is_revision
FROM f
