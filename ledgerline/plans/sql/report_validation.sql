-- Status per distinct report id: duplicate ids, missing tables and missing questions are rejected.
WITH d AS (SELECT DISTINCT * FROM reports),
c AS (SELECT id, count(*) AS copies FROM d GROUP BY id),
s AS (
    SELECT d.id,
           CASE WHEN c.copies > 1 THEN 'duplicate_id'
                WHEN d."table" IS NULL OR len(d."table") = 0 THEN 'no_table'
                WHEN d.qa IS NULL THEN 'no_question' END AS reason,
           coalesce(len(d.pre_text), 0) + coalesce(len(d.post_text), 0) AS n_text,
           coalesce(len(d."table"), 0) AS n_rows,
           coalesce(len(d.qa.gold_inds), 0) AS n_gold
    FROM d JOIN c ON c.id = d.id
)
SELECT id, CASE WHEN max(reason) IS NULL THEN 'ok' ELSE 'rejected' END AS status, max(reason) AS reason,
       CAST(min(n_text) AS INTEGER) AS n_text, CAST(min(n_rows) AS INTEGER) AS n_rows, CAST(min(n_gold) AS INTEGER) AS n_gold
FROM s GROUP BY id
