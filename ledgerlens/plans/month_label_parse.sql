-- Distinct month texts of monthly-family data rows, read as '<full month name>-<yyyy>'.
WITH texts AS (
    SELECT DISTINCT cells[1] AS month_text
    FROM workbook_cells
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^.*upi.*Monthly.*\.xlsx$')
      AND sheet_index = 0 AND row_idx > 1 AND cells[1] IS NOT NULL
),
m AS (
    SELECT month_text, lower(regexp_replace(month_text, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM texts
)
SELECT month_text,
    CASE WHEN regexp_full_match(t, '(january|february|march|april|may|june|july|august|september|october|november|december)-[0-9]{4}')
          AND TRY_CAST(split_part(t, '-', 2) AS INTEGER) >= 1
         THEN make_date(TRY_CAST(split_part(t, '-', 2) AS INTEGER),
                        list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], split_part(t, '-', 1)), 1)
    END AS report_month
FROM m
