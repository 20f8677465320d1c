-- Panel master rows without a month key or a system key, with the reason.
SELECT p.entity_code, p.report_month, p.month_label, p.payment_system,
    CASE WHEN d.date_id IS NULL AND s.system_id IS NULL THEN 'no_month,no_system'
         WHEN d.date_id IS NULL THEN 'no_month' ELSE 'no_system' END AS reason
FROM {{payment_systems_master}} p
LEFT JOIN {{date_dimension}} d ON d.report_month = p.report_month
LEFT JOIN {{payment_system_dimension}} s ON s.system_name = p.payment_system
WHERE d.date_id IS NULL OR s.system_id IS NULL
