-- Growth on the same entity's calendar month before, by self-join; no forward fill.
WITH m AS (SELECT entity_code, report_month, volume_mn, value_cr FROM {{upi_monthly_master}})
SELECT a.entity_code, a.report_month, a.volume_mn,
    round_even(CASE WHEN b.volume_mn <> 0 THEN (a.volume_mn / b.volume_mn - 1) * 100 END * 100, 0) / 100 AS volume_mom_cal_pct,
    round_even(CASE WHEN b.value_cr <> 0 THEN (a.value_cr / b.value_cr - 1) * 100 END * 100, 0) / 100 AS value_mom_cal_pct
FROM m a LEFT JOIN m b ON b.entity_code = a.entity_code AND b.report_month = a.report_month - INTERVAL 1 MONTH
