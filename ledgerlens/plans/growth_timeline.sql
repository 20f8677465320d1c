-- Monthly fact with labels, fiscal-year running volume and volume rank within the fiscal year.
SELECT entity_code, report_month, month_name, calendar_year, financial_year,
    volume_mn, value_cr, banks_live, volume_mom_pct, value_mom_pct, avg_txn_value_rs, volume_yoy_pct,
    CAST(sum(volume_mn) OVER (PARTITION BY entity_code, financial_year ORDER BY report_month
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(22,2)) AS fy_cumulative_volume_mn,
    CAST(rank() OVER (PARTITION BY entity_code, financial_year ORDER BY volume_mn DESC NULLS FIRST) AS INTEGER) AS volume_rank_in_fy
FROM {{monthly_fact_rows}}
