-- The five model features standardised per entity by mean and population deviation.
WITH f AS (SELECT * FROM {{anomaly_features}}),
s AS (
    SELECT *,
        avg(volume_mom_pct) OVER w AS m1, stddev_pop(volume_mom_pct) OVER w AS s1, max(volume_mom_pct) OVER w = min(volume_mom_pct) OVER w AS k1,
        avg(value_mom_pct) OVER w AS m2, stddev_pop(value_mom_pct) OVER w AS s2, max(value_mom_pct) OVER w = min(value_mom_pct) OVER w AS k2,
        avg(vol_val_divergence) OVER w AS m3, stddev_pop(vol_val_divergence) OVER w AS s3, max(vol_val_divergence) OVER w = min(vol_val_divergence) OVER w AS k3,
        avg(avg_txn_delta) OVER w AS m4, stddev_pop(avg_txn_delta) OVER w AS s4, max(avg_txn_delta) OVER w = min(avg_txn_delta) OVER w AS k4,
        avg(fy_position) OVER w AS m5, stddev_pop(fy_position) OVER w AS s5, max(fy_position) OVER w = min(fy_position) OVER w AS k5
    FROM f WINDOW w AS (PARTITION BY entity_code)
)
SELECT entity_code, report_month, [
    CASE WHEN k1 OR s1 = 0 THEN 0.0 ELSE (volume_mom_pct - m1) / s1 END,
    CASE WHEN k2 OR s2 = 0 THEN 0.0 ELSE (value_mom_pct - m2) / s2 END,
    CASE WHEN k3 OR s3 = 0 THEN 0.0 ELSE (vol_val_divergence - m3) / s3 END,
    CASE WHEN k4 OR s4 = 0 THEN 0.0 ELSE (avg_txn_delta - m4) / s4 END,
    CASE WHEN k5 OR s5 = 0 THEN 0.0 ELSE (fy_position - m5) / s5 END
] AS features
FROM s
