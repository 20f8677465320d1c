-- Typed rows of the monthly-series workbooks: first sheet, below the header, one per grid row,
-- month read as '<full month name>-<yyyy>' after trimming Unicode white space.
WITH grid AS (
    SELECT DISTINCT ON (path, sheet_index, row_idx) path, entity_code, row_idx, cells, landed_at
    FROM workbook_cells
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^.*upi.*Monthly.*\.xlsx$')
      AND sheet_index = 0 AND row_idx > 1
),
cleaned AS (
    SELECT *,
        lower(regexp_replace(cells[1], '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS m,
        regexp_replace(cells[2], '[,₹]|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS b,
        regexp_replace(cells[3], '[,₹]|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS v,
        regexp_replace(cells[4], '[,₹]|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS c
    FROM grid
),
typed AS (
    SELECT path, entity_code, row_idx,
        CASE WHEN regexp_full_match(m, '(january|february|march|april|may|june|july|august|september|october|november|december)-[0-9]{4}')
              AND TRY_CAST(split_part(m, '-', 2) AS INTEGER) >= 1
             THEN make_date(TRY_CAST(split_part(m, '-', 2) AS INTEGER),
                            list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], split_part(m, '-', 1)),
                            1)
        END AS report_month,
        CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS b_num,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS volume_mn,
        CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c AS DOUBLE) END AS value_cr,
        landed_at
    FROM cleaned
)
SELECT path, entity_code, row_idx, report_month,
    CASE WHEN b_num = floor(b_num) THEN TRY_CAST(b_num AS INTEGER) END AS banks_live,
    volume_mn, value_cr, landed_at
FROM typed
WHERE report_month IS NOT NULL
