-- Observed months of both masters, keyed in month order, with calendar and fiscal attributes.
WITH months AS (
    SELECT report_month FROM {{upi_monthly_master}}
    UNION
    SELECT report_month FROM {{sheet_month_parse}} WHERE report_month IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY report_month) AS INTEGER) AS date_id,
    report_month,
    CAST(month(report_month) AS SMALLINT) AS month_num,
    strftime(report_month, '%B') AS month_name,
    CAST(quarter(report_month - INTERVAL 3 MONTH) AS SMALLINT) AS quarter,
    CAST(year(report_month) AS SMALLINT) AS calendar_year,
    'FY' || CAST(year(report_month - INTERVAL 3 MONTH) AS VARCHAR) || '-' ||
        lpad(CAST((year(report_month - INTERVAL 3 MONTH) + 1) % 100 AS VARCHAR), 2, '0') AS financial_year,
    CAST(month(report_month - INTERVAL 3 MONTH) AS SMALLINT) AS fy_month_num
FROM months
