-- Six rows per payment-system file (one per tracked system), the best file per entity, month
-- and system (rank, file name, path; NULL months together), and shares of the month's exact total.
WITH files AS (
    SELECT path, entity_code, month_label, report_month,
        regexp_extract(path, '[^/]*$') AS file_name,
        CASE WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '^PSI.*\.XLSX$') THEN 1
             WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '^PSI.*\.xlsx$') THEN 2
             WHEN regexp_matches(regexp_extract(path, '[^/]*$'), '^PAYMENTSYSTEM.*\.XLSX$') THEN 3
             ELSE 4 END AS pattern_rank
    FROM {{sheet_month_parse}}
),
dense AS (
    SELECT f.*, s.system_name AS payment_system, m.volume_mn, m.value_cr
    FROM files f CROSS JOIN system_labels s
    LEFT JOIN {{psi_label_metrics}} m ON m.path = f.path AND m.payment_system = s.system_name
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY entity_code, report_month, payment_system
                                 ORDER BY pattern_rank, file_name, path) AS rn
    FROM dense
),
kept AS (SELECT * FROM best WHERE rn = 1),
tot AS (
    SELECT *,
        CAST(sum(CAST(volume_mn AS DECIMAL(38,2))) OVER (PARTITION BY entity_code, report_month) AS DOUBLE) AS tv,
        CAST(sum(CAST(value_cr AS DECIMAL(38,2))) OVER (PARTITION BY entity_code, report_month) AS DOUBLE) AS tc
    FROM kept
)
SELECT entity_code, report_month, month_label, payment_system, volume_mn, value_cr,
    CASE WHEN report_month IS NOT NULL AND volume_mn IS NOT NULL AND tv <> 0
         THEN round_even(volume_mn * 100.0 / tv * 100.0, 0) / 100.0 END AS share_of_volume_pct,
    CASE WHEN report_month IS NOT NULL AND value_cr IS NOT NULL AND tc <> 0
         THEN round_even(value_cr * 100.0 / tc * 100.0, 0) / 100.0 END AS share_of_value_pct
FROM tot
