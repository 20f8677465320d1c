-- Per entity and fiscal year: totals, mean, peak, trough, range, mean ticket, banks, growth.
WITH f AS (SELECT * FROM {{monthly_fact_rows}}),
a AS (
    SELECT entity_code, financial_year,
        count(*) AS months_count,
        CAST(sum(volume_mn) AS DECIMAL(22,2)) AS total_volume_mn,
        CAST(sum(value_cr) AS DECIMAL(25,2)) AS total_value_cr,
        CAST(sum(volume_mn) AS DOUBLE) / count(volume_mn) AS avg_monthly_volume,
        max(volume_mn) AS peak_volume_mn,
        min(volume_mn) AS trough_volume_mn,
        CAST(max(volume_mn) - min(volume_mn) AS DECIMAL(13,2)) AS volume_range_mn,
        CAST(sum(avg_txn_value_rs) AS DOUBLE) / count(avg_txn_value_rs) AS avg_txn_value_rs,
        max(banks_live) AS max_banks_live
    FROM f GROUP BY entity_code, financial_year
),
p AS (
    SELECT *, lag(total_volume_mn) OVER (PARTITION BY entity_code ORDER BY financial_year) AS prev FROM a
)
SELECT entity_code, financial_year, months_count, total_volume_mn, total_value_cr, avg_monthly_volume,
    peak_volume_mn, trough_volume_mn, volume_range_mn, avg_txn_value_rs, max_banks_live,
    CASE WHEN prev <> 0 THEN
        CAST(sign(total_volume_mn - prev) * sign(prev)
             * ((2 * abs(CAST((total_volume_mn - prev) * 100 AS HUGEINT) * 10000) + abs(CAST(prev * 100 AS HUGEINT)))
                // (2 * abs(CAST(prev * 100 AS HUGEINT)))) AS DOUBLE) / 100
    END AS fyoy_volume_growth_pct
FROM p
