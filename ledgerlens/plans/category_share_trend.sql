-- Per entity, month and system category: summed volume and shares.
SELECT entity_code, report_month, system_category,
    CAST(sum(volume_mn) AS DECIMAL(22,2)) AS volume_mn,
    CAST(sum(share_of_volume_pct) AS DECIMAL(16,2)) AS volume_share_pct,
    CAST(sum(share_of_value_pct) AS DECIMAL(16,2)) AS value_share_pct
FROM {{system_fact_rows}}
GROUP BY entity_code, report_month, system_category
