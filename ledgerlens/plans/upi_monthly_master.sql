-- Monthly master: typed monthly rows, first copy per entity-month (smallest file name, path,
-- row), positional growth with gaps forward-filled, ticket, fiscal year, half-even rounding.
WITH grid AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name, entity_code, row_idx, cells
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
    SELECT path, file_name, entity_code, row_idx,
        CASE WHEN regexp_full_match(m, '(january|february|march|april|may|june|july|august|september|october|november|december)-[0-9]{4}')
              AND TRY_CAST(split_part(m, '-', 2) AS INTEGER) >= 1
             THEN make_date(TRY_CAST(split_part(m, '-', 2) AS INTEGER),
                            list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], split_part(m, '-', 1)),
                            1)
        END AS report_month,
        CASE WHEN regexp_full_match(b, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(b AS DOUBLE) END AS b_num,
        CASE WHEN regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(v AS DOUBLE) END AS volume_mn,
        CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(c AS DOUBLE) END AS value_cr
    FROM cleaned
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY entity_code, report_month ORDER BY file_name, path, row_idx) AS rn
    FROM typed WHERE report_month IS NOT NULL
),
deduped AS (
    SELECT entity_code, report_month,
        CASE WHEN b_num = floor(b_num) THEN TRY_CAST(b_num AS INTEGER) END AS banks_live,
        volume_mn, value_cr
    FROM ranked WHERE rn = 1
),
filled AS (
    SELECT *,
        last_value(volume_mn IGNORE NULLS) OVER (PARTITION BY entity_code ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fv,
        last_value(value_cr IGNORE NULLS) OVER (PARTITION BY entity_code ORDER BY report_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fc
    FROM deduped
),
grown AS (
    SELECT *,
        lag(fv, 1) OVER (PARTITION BY entity_code ORDER BY report_month) AS pv,
        lag(fc, 1) OVER (PARTITION BY entity_code ORDER BY report_month) AS pc,
        lag(fv, 12) OVER (PARTITION BY entity_code ORDER BY report_month) AS pv12
    FROM filled
)
SELECT entity_code, report_month, banks_live,
    round_even(volume_mn * 100, 0) / 100 AS volume_mn,
    round_even(value_cr * 100, 0) / 100 AS value_cr,
    round_even(CASE WHEN pv <> 0 THEN (fv / pv - 1) * 100 END * 100, 0) / 100 AS volume_mom_pct,
    round_even(CASE WHEN pc <> 0 THEN (fc / pc - 1) * 100 END * 100, 0) / 100 AS value_mom_pct,
    round_even(CASE WHEN volume_mn <> 0 THEN value_cr * 10 / volume_mn END * 100, 0) / 100 AS avg_txn_value_rs,
    round_even(CASE WHEN pv12 <> 0 THEN (fv / pv12 - 1) * 100 END * 100, 0) / 100 AS volume_yoy_pct,
    'FY' || CAST(year(report_month - INTERVAL 3 MONTH) AS VARCHAR) || '-' ||
        lpad(CAST((year(report_month - INTERVAL 3 MONTH) + 1) % 100 AS VARCHAR), 2, '0') AS financial_year
FROM grown
