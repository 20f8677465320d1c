-- Every monthly fact row with its growth z-score against the entity's whole series.
WITH f AS (SELECT * FROM {{monthly_fact_rows}}),
s AS (
    SELECT entity_code, CAST(sum(volume_mom_pct) AS DOUBLE) / count(volume_mom_pct) AS m,
        stddev_samp(CAST(volume_mom_pct AS DOUBLE)) AS sd
    FROM f GROUP BY entity_code
)
SELECT entity_code, report_month, volume_mn, volume_mom_pct,
    round(CASE WHEN sd <> 0 THEN (CAST(volume_mom_pct AS DOUBLE) - m) / sd END, 2) AS z_score
FROM f JOIN s USING (entity_code)
