-- System fact rows with labels and each system's volume rank within its entity-month.
SELECT entity_code, report_month, month_name, calendar_year, system_name, system_category,
    volume_mn, value_cr, share_of_volume_pct, share_of_value_pct,
    CAST(rank() OVER (PARTITION BY entity_code, report_month ORDER BY volume_mn DESC NULLS FIRST) AS INTEGER) AS volume_rank
FROM {{system_fact_rows}}
