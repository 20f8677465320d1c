-- Monthly data rows whose month text is NULL or does not read as a month.
WITH grid AS (
    SELECT DISTINCT ON (path, sheet_index, row_idx) path, entity_code, row_idx, cells
    FROM workbook_cells
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^.*upi.*Monthly.*\.xlsx$')
      AND sheet_index = 0 AND row_idx > 1
),
m AS (
    SELECT *, lower(regexp_replace(cells[1], '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS t FROM grid
)
SELECT path, entity_code, row_idx, cells[1] AS month_text,
    len(list_filter(cells, lambda x: x IS NOT NULL AND regexp_replace(x, '^[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') <> '')) = 0 AS is_blank
FROM m
WHERE t IS NULL
   OR NOT regexp_full_match(t, '(january|february|march|april|may|june|july|august|september|october|november|december)-[0-9]{4}')
   OR TRY_CAST(split_part(t, '-', 2) AS INTEGER) < 1
