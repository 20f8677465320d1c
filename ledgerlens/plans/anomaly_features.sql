-- Model input months: rows with both growth rates, divergence, ticket change over the kept rows
-- (gaps forward-filled), fiscal position; rows with any NULL dropped.
WITH t AS (
    SELECT entity_code, report_month, month_name, CAST(calendar_year AS INTEGER) AS calendar_year, financial_year,
        CAST(fy_month_num AS INTEGER) AS fy_month_num,
        CAST(volume_mn AS DOUBLE) AS volume_mn, CAST(value_cr AS DOUBLE) AS value_cr,
        CAST(volume_mom_pct AS DOUBLE) AS volume_mom_pct, CAST(value_mom_pct AS DOUBLE) AS value_mom_pct,
        CAST(avg_txn_value_rs AS DOUBLE) AS avg_txn_value_rs, banks_live
    FROM {{monthly_fact_rows}}
    WHERE volume_mom_pct IS NOT NULL AND value_mom_pct IS NOT NULL
),
f AS (
    SELECT *, last_value(avg_txn_value_rs IGNORE NULLS) OVER (PARTITION BY entity_code ORDER BY report_month
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g
    FROM t
),
l AS (SELECT *, lag(g) OVER (PARTITION BY entity_code ORDER BY report_month) AS g0 FROM f)
SELECT * FROM (
    SELECT entity_code, report_month, month_name, calendar_year, financial_year, fy_month_num,
        volume_mn, value_cr, volume_mom_pct, value_mom_pct, avg_txn_value_rs, banks_live,
        volume_mom_pct - value_mom_pct AS vol_val_divergence,
        CASE WHEN g0 <> 0 THEN (g / g0 - 1) * 100 END AS avg_txn_delta,
        fy_month_num AS fy_position
    FROM l
)
WHERE month_name IS NOT NULL AND calendar_year IS NOT NULL AND financial_year IS NOT NULL
  AND volume_mn IS NOT NULL AND value_cr IS NOT NULL AND avg_txn_value_rs IS NOT NULL
  AND banks_live IS NOT NULL AND avg_txn_delta IS NOT NULL
