-- Each entity's growth against all entities' growth in the same month (mean summed exactly).
WITH m AS (SELECT entity_code, report_month, volume_mom_pct FROM {{upi_monthly_master}} WHERE volume_mom_pct IS NOT NULL),
s AS (
    SELECT report_month, count(*) AS n_peers,
        CAST(sum(CAST(volume_mom_pct AS DECIMAL(38,2))) AS DOUBLE) / count(*) AS peer_mean,
        stddev_samp(volume_mom_pct) AS peer_sd
    FROM m GROUP BY report_month
)
SELECT entity_code, report_month, volume_mom_pct, n_peers, peer_mean, peer_sd,
    round_even(CASE WHEN peer_sd <> 0 THEN (volume_mom_pct - peer_mean) / peer_sd END * 100, 0) / 100 AS peer_z
FROM m JOIN s USING (report_month)
