-- Recall at 3 and 5 of the saved retriever scores over questions with gold evidence.
WITH d AS (SELECT DISTINCT * FROM reports),
u AS (SELECT * FROM d WHERE id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
g AS (SELECT DISTINCT id, t.g.key AS cand_key FROM u, unnest(u.qa.gold_inds) AS t(g) WHERE t.g.key IS NOT NULL),
f AS (SELECT report_id, cand_key, arg_min(logit_1, batch_pos) AS score FROM evidence_scores GROUP BY report_id, cand_key),
k AS (SELECT *, regexp_extract(cand_key, '^(text|table)_', 1) AS kind,
             TRY_CAST(regexp_extract(cand_key, '_([0-9]+)$', 1) AS INTEGER) AS idx FROM f),
r AS (SELECT report_id, cand_key, row_number() OVER (PARTITION BY report_id
             ORDER BY score DESC, CASE WHEN kind = 'text' THEN 0 ELSE 1 END, idx) AS rnk FROM k),
q AS (
    SELECT g.id, count(*) AS n_gold,
           count(*) FILTER (WHERE r.rnk <= 3) AS h3,
           count(*) FILTER (WHERE r.rnk <= 5) AS h5
    FROM g LEFT JOIN r ON r.report_id = g.id AND r.cand_key = g.cand_key
    GROUP BY g.id
)
SELECT avg(h3 / n_gold) AS recall_at_3, avg(h5 / n_gold) AS recall_at_5, count(*) AS n_questions FROM q
