-- Lenient BIO spans of the gold tags of every sentence: a span starts at B- or at an I- that continues nothing.
WITH p AS (
    SELECT sent_id, task, tags, generate_subscripts(tags, 1) - 1 AS i FROM tagged_sentences
),
t AS (
    SELECT sent_id, task, i, tags[i + 1] AS tag, CASE WHEN i > 0 THEN tags[i] END AS prev FROM p
),
c AS (
    SELECT *, coalesce(i > 0 AND tag <> 0 AND tag % 2 = 0 AND prev <> 0 AND (prev + 1) // 2 = (tag + 1) // 2, false) AS cont
    FROM t WHERE tag <> 0
),
s AS (
    SELECT *, sum(CASE WHEN cont THEN 0 ELSE 1 END) OVER (PARTITION BY sent_id ORDER BY i
                                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
    FROM c
),
g AS (
    SELECT sent_id, any_value(task) AS task, span_no, min(i) AS start, max(i) AS "end",
           arg_min((tag + 1) // 2, i) AS k
    FROM s GROUP BY sent_id, span_no
)
SELECT sent_id, task,
       CASE WHEN task = 'entity' THEN ['PER', 'ORG', 'LOC', 'MISC'][k] ELSE 'N' || CAST(k AS VARCHAR) END AS type,
       CAST(start AS INTEGER) AS start, CAST("end" AS INTEGER) AS "end"
FROM g
