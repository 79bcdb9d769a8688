-- First score per candidate, ranked per report: score desc, text before table, lower index.
WITH f AS (
    SELECT report_id, cand_key, arg_min(logit_1, batch_pos) AS score
    FROM evidence_scores
    GROUP BY report_id, cand_key
),
k AS (
    SELECT *, regexp_extract(cand_key, '^(text|table)_', 1) AS kind,
           TRY_CAST(regexp_extract(cand_key, '_([0-9]+)$', 1) AS INTEGER) AS idx
    FROM f
),
r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY report_id
                  ORDER BY score DESC, CASE WHEN kind = 'text' THEN 0 ELSE 1 END, idx) AS INTEGER) AS rnk
    FROM k
)
SELECT report_id, cand_key, kind, idx, score, rnk AS rank, rnk <= 5 AS in_top FROM r
