-- UPI in the monthly series against the panel, per entity and month present in both.
SELECT m.entity_code, m.report_month,
    m.volume_mn AS monthly_volume_mn, p.volume_mn AS panel_volume_mn,
    m.value_cr AS monthly_value_cr, p.value_cr AS panel_value_cr,
    round_even(CASE WHEN m.volume_mn <> 0 THEN 100.0 * (p.volume_mn - m.volume_mn) / m.volume_mn END * 100, 0) / 100 AS volume_diff_pct,
    round_even(CASE WHEN m.value_cr <> 0 THEN 100.0 * (p.value_cr - m.value_cr) / m.value_cr END * 100, 0) / 100 AS value_diff_pct
FROM {{upi_monthly_master}} m
JOIN {{payment_systems_master}} p
  ON p.entity_code = m.entity_code AND p.report_month = m.report_month AND p.payment_system = 'UPI'
