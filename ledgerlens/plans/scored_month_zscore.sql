-- Growth z-score over the model months only (sample deviation), half-even to 2 places.
WITH f AS (SELECT entity_code, report_month, volume_mom_pct FROM {{anomaly_features}}),
s AS (
    SELECT entity_code, CAST(sum(CAST(volume_mom_pct AS DECIMAL(38,2))) AS DOUBLE) / count(volume_mom_pct) AS m,
        stddev_samp(volume_mom_pct) AS sd
    FROM f GROUP BY entity_code
)
SELECT entity_code, report_month, volume_mom_pct,
    round_even(CASE WHEN sd <> 0 THEN (volume_mom_pct - m) / sd END * 100, 0) / 100 AS z_score
FROM f JOIN s USING (entity_code)
