-- Per fiscal year, entities ranked by their total volume, NULL totals first.
WITH a AS (
    SELECT financial_year, entity_code, count(*) AS months_count, CAST(sum(volume_mn) AS DECIMAL(22,2)) AS total_volume_mn
    FROM {{monthly_fact_rows}} GROUP BY financial_year, entity_code
)
SELECT financial_year, entity_code, months_count, total_volume_mn,
    CAST(rank() OVER (PARTITION BY financial_year ORDER BY total_volume_mn DESC NULLS FIRST) AS INTEGER) AS volume_rank
FROM a
