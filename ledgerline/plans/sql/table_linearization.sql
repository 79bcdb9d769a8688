-- Every table row (header included) as 'the <label> of <column> is <cell> ;' sentences after the header's first cell.
WITH d AS (SELECT DISTINCT id, "table" FROM reports WHERE "table" IS NOT NULL AND len("table") > 0),
r AS (SELECT id, "table", generate_subscripts("table", 1) AS ri FROM d),
x AS (SELECT id, ri - 1 AS row_idx, "table"[1] AS h, "table"[ri] AS row FROM r),
s AS (
    SELECT id, row_idx,
           CASE WHEN coalesce(h[1], '') <> '' THEN h[1] || ' ' ELSE '' END
           || array_to_string(list_transform(range(1, least(len(h), len(row))), lambda j:
                  'the ' || coalesce(row[1], '') || ' of ' || coalesce(h[j + 1], '') || ' is '
                  || coalesce(row[j + 1], '') || ' ; '), '') AS raw
    FROM x
)
SELECT id, CAST(row_idx AS INTEGER) AS row_idx,
       regexp_replace(regexp_replace(raw, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g') AS text
FROM s
