-- Distinct cell texts read as numbers after removing ',', the rupee sign and white space.
WITH texts AS (
    SELECT DISTINCT cell AS cell_text FROM (SELECT unnest(cells) AS cell FROM workbook_cells) WHERE cell IS NOT NULL
),
c AS (SELECT cell_text, regexp_replace(cell_text, '[,₹]|[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]', '', 'g') AS x FROM texts)
SELECT cell_text,
    CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(x AS DOUBLE) END AS value
FROM c
