-- Z-score anomalies with direction and known-event context.
SELECT z.entity_code, z.report_month, z.volume_mom_pct, z.z_score,
    CASE WHEN z.volume_mom_pct > 0 THEN 'SPIKE' ELSE 'DIP' END AS direction,
    coalesce(k.context, 'Investigate — no known cause') AS context,
    k.context IS NOT NULL AS is_known
FROM {{zscore_growth_flags}} z LEFT JOIN known_events k ON k.report_month = z.report_month
WHERE z.anomaly_flag = 'ANOMALY'
