-- Line items by company and year; the figure of the latest report year and the number of different values.
WITH d AS (SELECT DISTINCT * FROM reports),
u AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
r AS (SELECT id, filename, "table", generate_subscripts("table", 1) AS ri FROM u),
l AS (SELECT id, filename, "table"[1] AS header, "table"[ri] AS row, ri,
             max(ri) OVER (PARTITION BY id, "table"[ri][1]) AS last_ri
      FROM r WHERE ri > 1 AND "table"[ri][1] <> ''),
c AS (SELECT split_part(filename, '/', 1) AS company, split_part(filename, '/', 2) AS report_year, row[1] AS item,
             header, row, generate_subscripts(row, 1) AS ci
      FROM l WHERE ri = last_ri AND regexp_full_match(split_part(filename, '/', 2), '[0-9]{4}')),
y AS (SELECT company, CAST(report_year AS INTEGER) AS report_year, item,
             list_filter(regexp_extract_all(header[ci], '[0-9]+'), lambda x: regexp_full_match(x, '(19|20)[0-9]{2}')) AS years,
             replace(trim(split_part(replace(row[ci], '$', ''), '(', 1), E' \t\n\r\x0b\x0c'), ',', '') AS cell
      FROM c WHERE ci > 1),
v AS (SELECT company, item, CAST(years[1] AS INTEGER) AS year, report_year,
             CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(cell AS DOUBLE)
                  WHEN contains(cell, '%') AND regexp_full_match(replace(cell, '%', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                      THEN CAST(replace(cell, '%', '') AS DOUBLE) / 100
             END AS value
      FROM y WHERE len(years) = 1),
n AS (SELECT *, max(report_year) OVER (PARTITION BY company, item, year) AS latest FROM v WHERE value IS NOT NULL)
SELECT company, item, year, CAST(latest AS INTEGER) AS report_year,
       CASE WHEN min(value) FILTER (report_year = latest) = max(value) FILTER (report_year = latest)
            THEN max(value) FILTER (report_year = latest) END AS value,
       count(DISTINCT value) AS n_values
FROM n
GROUP BY company, item, year, latest
