-- Per entity: plain means over months of UPI's shares and RTGS's value share (exact sums).
WITH p AS (SELECT * FROM {{payment_systems_master}} WHERE report_month IS NOT NULL)
SELECT entity_code, count(DISTINCT report_month) AS months,
    round_even(CAST(sum(CASE WHEN payment_system = 'UPI' THEN CAST(share_of_volume_pct AS DECIMAL(38,2)) END) AS DOUBLE)
        / count(CASE WHEN payment_system = 'UPI' THEN share_of_volume_pct END) * 100, 0) / 100 AS mean_upi_volume_share_pct,
    round_even(CAST(sum(CASE WHEN payment_system = 'UPI' THEN CAST(share_of_value_pct AS DECIMAL(38,2)) END) AS DOUBLE)
        / count(CASE WHEN payment_system = 'UPI' THEN share_of_value_pct END) * 100, 0) / 100 AS mean_upi_value_share_pct,
    round_even(CAST(sum(CASE WHEN payment_system = 'RTGS' THEN CAST(share_of_value_pct AS DECIMAL(38,2)) END) AS DOUBLE)
        / count(CASE WHEN payment_system = 'RTGS' THEN share_of_value_pct END) * 100, 0) / 100 AS mean_rtgs_value_share_pct
FROM p GROUP BY entity_code
