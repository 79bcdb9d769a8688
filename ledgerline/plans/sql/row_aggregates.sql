-- Sum, average, minimum and maximum per (report, row label); the last row of a repeated label wins.
WITH d AS (SELECT DISTINCT * FROM reports),
u AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
r AS (SELECT id, "table", generate_subscripts("table", 1) AS ri FROM u),
rows AS (
    SELECT id, ri - 1 AS row_idx, "table"[ri][1] AS row_label,
           list_transform("table"[ri][2:], lambda x: CASE
        WHEN regexp_full_match(replace(trim(split_part(replace(x, '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(trim(split_part(replace(x, '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', '') AS DOUBLE)
        WHEN contains(replace(trim(split_part(replace(x, '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '%')
         AND regexp_full_match(replace(replace(trim(split_part(replace(x, '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '%', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(replace(trim(split_part(replace(x, '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '%', '') AS DOUBLE) / 100
    END) AS vals
    FROM r
),
last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, row_label ORDER BY row_idx DESC) AS rn
                   FROM rows WHERE row_label IS NOT NULL) WHERE rn = 1
),
v AS (SELECT *, len(vals) > 0 AND len(list_filter(vals, lambda x: x IS NULL)) = 0 AS valid FROM last)
SELECT id, row_label, valid,
       CASE WHEN valid THEN list_sum(vals) END AS row_sum,
       CASE WHEN valid THEN list_sum(vals) / len(vals) END AS row_avg,
       CASE WHEN valid THEN list_min(vals) END AS row_min,
       CASE WHEN valid THEN list_max(vals) END AS row_max
FROM v
