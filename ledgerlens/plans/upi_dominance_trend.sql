-- One wide row per entity-month: UPI volume and shares, NEFT and IMPS volume, RTGS value, retail total.
SELECT entity_code, report_month, month_name, calendar_year,
    max(CASE WHEN system_name = 'UPI' THEN volume_mn END) AS upi_volume_mn,
    max(CASE WHEN system_name = 'UPI' THEN share_of_volume_pct END) AS upi_volume_share_pct,
    max(CASE WHEN system_name = 'UPI' THEN share_of_value_pct END) AS upi_value_share_pct,
    max(CASE WHEN system_name = 'NEFT' THEN volume_mn END) AS neft_volume_mn,
    max(CASE WHEN system_name = 'IMPS' THEN volume_mn END) AS imps_volume_mn,
    max(CASE WHEN system_name = 'RTGS' THEN value_cr END) AS rtgs_value_cr,
    CAST(coalesce(sum(CASE WHEN system_category = 'Retail' THEN coalesce(volume_mn, 0) END), 0) AS DECIMAL(22,2)) AS total_retail_volume_mn
FROM {{system_fact_rows}}
GROUP BY entity_code, report_month, month_name, calendar_year
