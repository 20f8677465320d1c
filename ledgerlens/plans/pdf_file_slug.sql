-- Export name stem of each extracted PDF and how many paths share it.
WITH p AS (SELECT DISTINCT path FROM extract_runs),
n AS (
    SELECT path, regexp_extract(path, '[^/]*$') AS file_name,
        lower(replace(replace(regexp_extract(path, '[^/]*$'), '.pdf', ''), ' ', '_')) AS slug
    FROM p
)
SELECT path, file_name, slug, count(*) OVER (PARTITION BY slug) AS slug_count FROM n
