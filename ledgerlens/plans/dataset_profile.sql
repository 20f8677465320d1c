-- Per entity and master: rows, distinct months, range, and the sorted systems of the panel.
SELECT entity_code, 'monthly' AS dataset, count(*) AS n_rows, count(DISTINCT report_month) AS distinct_months,
    min(report_month) AS first_month, max(report_month) AS last_month, CAST(NULL AS VARCHAR[]) AS systems
FROM {{upi_monthly_master}} GROUP BY entity_code
UNION ALL
SELECT entity_code, 'panel' AS dataset, count(*), count(DISTINCT report_month), min(report_month), max(report_month),
    list_sort(list_distinct(list(payment_system)))
FROM {{payment_systems_master}} GROUP BY entity_code
