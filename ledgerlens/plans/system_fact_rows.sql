-- Panel master rows as stored in the system fact (decimal measures), with both dimensions.
SELECT p.entity_code, d.date_id, d.report_month, d.month_name, d.calendar_year,
    s.system_id, s.system_name, s.system_category,
    CAST(p.volume_mn AS DECIMAL(12,2)) AS volume_mn,
    CAST(p.value_cr AS DECIMAL(15,2)) AS value_cr,
    CAST(p.share_of_volume_pct AS DECIMAL(6,2)) AS share_of_volume_pct,
    CAST(p.share_of_value_pct AS DECIMAL(6,2)) AS share_of_value_pct
FROM {{payment_systems_master}} p
JOIN {{date_dimension}} d ON d.report_month = p.report_month
JOIN {{payment_system_dimension}} s ON s.system_name = p.payment_system
