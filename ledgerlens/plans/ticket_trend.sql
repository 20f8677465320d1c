-- Ticket with its three-row moving average and change from the first month, rounded half away
-- from zero in exact integer cents.
WITH f AS (SELECT *, CAST(avg_txn_value_rs * 100 AS BIGINT) AS t FROM {{monthly_fact_rows}}),
w AS (
    SELECT *,
        sum(t) OVER (PARTITION BY entity_code ORDER BY report_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
        count(t) OVER (PARTITION BY entity_code ORDER BY report_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3,
        first_value(t) OVER (PARTITION BY entity_code ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS t0
    FROM f
)
SELECT entity_code, report_month, financial_year, month_name, avg_txn_value_rs, volume_mn,
    CASE WHEN n3 > 0 THEN CAST(sign(s3) * ((2 * abs(s3) + n3) // (2 * n3)) AS DOUBLE) / 100 END AS rolling_3m_avg_txn_value,
    CASE WHEN t0 <> 0 AND t IS NOT NULL THEN
        CAST(sign(t - t0) * sign(t0) * ((2 * abs(CAST(t - t0 AS HUGEINT) * 10000) + abs(t0)) // (2 * abs(t0))) AS DOUBLE) / 100
    END AS pct_change_from_start
FROM w
