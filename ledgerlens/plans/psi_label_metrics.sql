-- Per payment-system workbook and tracked system: the last matching label row on the active
-- sheet within the first 60 rows; the two point-of-sale labels go by order of appearance.
-- Measures are rounded on the exact binary value (error-free product x*100 = p + err).
WITH grid AS (
    SELECT DISTINCT ON (path, sheet_index, row_idx) path, entity_code, sheet_name, sheet_index, is_active, row_idx, cells
    FROM workbook_cells
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^(PSI|PAYMENTSYSTEM).*\.(XLSX|xlsx)$')
),
files AS (
    SELECT path, min(entity_code) AS entity_code, min(CASE WHEN sheet_index = 0 THEN sheet_name END) AS month_label
    FROM grid GROUP BY path
),
labels AS (
    SELECT sheet_label, system_name, key_order, ends_with(sheet_label, 'PoS based $') AS by_order,
        first(system_name ORDER BY CASE WHEN ends_with(sheet_label, 'PoS based $') THEN key_order END ASC NULLS LAST) OVER () AS first_system,
        first(system_name ORDER BY CASE WHEN ends_with(sheet_label, 'PoS based $') THEN key_order END DESC NULLS LAST) OVER () AS later_system
    FROM system_labels
),
matched AS (
    SELECT g.path, g.sheet_index, g.row_idx, g.cells, l.system_name, l.by_order, l.first_system, l.later_system
    FROM grid g JOIN labels l
      ON regexp_replace(g.cells[2], '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') = l.sheet_label
    WHERE g.is_active AND g.row_idx <= 60
),
assigned AS (
    SELECT *,
        CASE WHEN by_order THEN
            CASE WHEN row_number() OVER (PARTITION BY path, by_order ORDER BY row_idx, sheet_index) = 1
                 THEN first_system ELSE later_system END
        ELSE system_name END AS payment_system
    FROM matched
),
latest AS (
    SELECT path, payment_system,
        arg_max(row_idx, (row_idx, sheet_index)) AS source_row,
        arg_max(cells, (row_idx, sheet_index)) AS cells
    FROM assigned GROUP BY path, payment_system
),
nums AS (
    SELECT path, payment_system, source_row,
        regexp_replace(cells[6], '[,₹]|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS v5,
        regexp_replace(cells[10], '[,₹]|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS v9
    FROM latest
),
vals AS (
    SELECT path, payment_system, source_row,
        CASE WHEN regexp_full_match(v5, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v5 AS DOUBLE) / 10 END AS x1,
        CASE WHEN regexp_full_match(v9, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v9 AS DOUBLE) END AS x2
    FROM nums
),
parts AS (
    SELECT *,
        x1 * 100.0 AS p1, (x1 * 134217729.0) - ((x1 * 134217729.0) - x1) AS h1,
        x2 * 100.0 AS p2, (x2 * 134217729.0) - ((x2 * 134217729.0) - x2) AS h2
    FROM vals
),
errs AS (
    SELECT *, (h1 * 100.0 - p1) + (x1 - h1) * 100.0 AS e1, (h2 * 100.0 - p2) + (x2 - h2) * 100.0 AS e2 FROM parts
)
SELECT e.path, f.entity_code, f.month_label,
    CASE WHEN regexp_full_match(f.month_label, '(?i)(january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4}')
          AND TRY_CAST(split_part(f.month_label, ' ', 2) AS INTEGER) >= 1
         THEN make_date(TRY_CAST(split_part(f.month_label, ' ', 2) AS INTEGER),
              list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(split_part(f.month_label, ' ', 1))), 1)
    END AS report_month,
    e.payment_system, e.source_row,
    CASE WHEN abs(p1 - floor(p1)) = 0.5 AND e1 > 0 THEN floor(p1) + 1
         WHEN abs(p1 - floor(p1)) = 0.5 AND e1 < 0 THEN floor(p1)
         ELSE round_even(p1, 0) END / 100.0 AS volume_mn,
    CASE WHEN abs(p2 - floor(p2)) = 0.5 AND e2 > 0 THEN floor(p2) + 1
         WHEN abs(p2 - floor(p2)) = 0.5 AND e2 < 0 THEN floor(p2)
         ELSE round_even(p2, 0) END / 100.0 AS value_cr
FROM errs e JOIN files f USING (path)
