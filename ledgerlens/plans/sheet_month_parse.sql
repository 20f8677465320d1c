-- Payment-system workbooks with rows: first sheet's name and the month it reads as.
WITH f AS (
    SELECT path, min(entity_code) AS entity_code, min(CASE WHEN sheet_index = 0 THEN sheet_name END) AS month_label
    FROM workbook_cells
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^(PSI|PAYMENTSYSTEM).*\.(XLSX|xlsx)$')
    GROUP BY path
),
m AS (
    SELECT *, regexp_full_match(month_label, '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4}') AS ok
    FROM f
),
d AS (
    SELECT path, entity_code, month_label,
        CASE WHEN ok AND TRY_CAST(split_part(month_label, ' ', 2) AS INTEGER) >= 1
             THEN make_date(TRY_CAST(split_part(month_label, ' ', 2) AS INTEGER),
                 list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(split_part(month_label, ' ', 1))), 1)
        END AS report_month
    FROM m
)
SELECT path, entity_code, month_label, report_month, report_month IS NOT NULL AS parsed FROM d
