-- Every table cell after column 0 with its typed value ('$' removed, cut at '(', commas removed, '%' / 100).
WITH d AS (SELECT DISTINCT * FROM reports),
u AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
r AS (SELECT id, "table", generate_subscripts("table", 1) AS ri FROM u),
rr AS (SELECT id, ri - 1 AS row_idx, "table"[ri] AS row FROM r),
c AS (SELECT id, row_idx, row, generate_subscripts(row, 1) AS ci FROM rr)
SELECT id, CAST(row_idx AS INTEGER) AS row_idx, CAST(ci - 1 AS INTEGER) AS col_idx, row[1] AS row_label, row[ci] AS raw,
       CASE
        WHEN regexp_full_match(replace(trim(split_part(replace(row[ci], '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(trim(split_part(replace(row[ci], '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', '') AS DOUBLE)
        WHEN contains(replace(trim(split_part(replace(row[ci], '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '%')
         AND regexp_full_match(replace(replace(trim(split_part(replace(row[ci], '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '%', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(replace(trim(split_part(replace(row[ci], '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', ''), '%', '') AS DOUBLE) / 100
    END AS value
FROM c
WHERE ci > 1
