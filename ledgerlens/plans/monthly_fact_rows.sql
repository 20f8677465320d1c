-- Monthly master rows as stored in the monthly fact (decimal measures), with the date dimension.
SELECT m.entity_code, d.date_id, d.report_month, d.month_name, d.calendar_year, d.financial_year, d.fy_month_num,
    m.banks_live,
    CAST(m.volume_mn AS DECIMAL(12,2)) AS volume_mn,
    CAST(m.value_cr AS DECIMAL(15,2)) AS value_cr,
    CAST(m.volume_mom_pct AS DECIMAL(8,2)) AS volume_mom_pct,
    CAST(m.value_mom_pct AS DECIMAL(8,2)) AS value_mom_pct,
    CAST(m.avg_txn_value_rs AS DECIMAL(10,2)) AS avg_txn_value_rs,
    CAST(m.volume_yoy_pct AS DECIMAL(8,2)) AS volume_yoy_pct
FROM {{upi_monthly_master}} m JOIN {{date_dimension}} d USING (report_month)
