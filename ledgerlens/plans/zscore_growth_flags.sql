-- Months with growth, their z-score against the entity's mean and sample deviation, and the flag.
WITH f AS (SELECT * FROM {{monthly_fact_rows}} WHERE volume_mom_pct IS NOT NULL),
s AS (
    SELECT entity_code, CAST(sum(volume_mom_pct) AS DOUBLE) / count(volume_mom_pct) AS avg_growth,
        stddev_samp(CAST(volume_mom_pct AS DOUBLE)) AS stddev_growth
    FROM f GROUP BY entity_code
),
z AS (
    SELECT f.*, s.avg_growth, s.stddev_growth,
        CASE WHEN s.stddev_growth <> 0 THEN (CAST(f.volume_mom_pct AS DOUBLE) - s.avg_growth) / s.stddev_growth END AS z
    FROM f JOIN s USING (entity_code)
)
SELECT entity_code, report_month, month_name, calendar_year, volume_mn, volume_mom_pct, avg_growth, stddev_growth,
    round(z, 2) AS z_score,
    CASE WHEN abs(z) > 1.5 THEN 'ANOMALY' ELSE 'NORMAL' END AS anomaly_flag
FROM z
