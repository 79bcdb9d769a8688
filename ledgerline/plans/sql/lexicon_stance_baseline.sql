-- The default five-list lexicon rule per stance sentence, scored per dataset (accuracy, weighted F1).
WITH hits AS (
    SELECT dataset, label,
           list_bool_or(list_transform(['inflation', 'prices', 'price level', 'wages', 'cost of living'], lambda x: contains(lower(sentence), x))) AS a1,
           list_bool_or(list_transform(['unemployment', 'slack', 'jobless', 'idle capacity'], lambda x: contains(lower(sentence), x))) AS b1,
           list_bool_or(list_transform(['decline', 'lower', 'weak', 'easing', 'fell', 'slow', 'decrease'], lambda x: contains(lower(sentence), x))) AS a2,
           list_bool_or(list_transform(['increase', 'rose', 'tightening', 'higher', 'strong', 'rising', 'accelerat'], lambda x: contains(lower(sentence), x))) AS b2,
           list_bool_or(list_transform(['not ', 'no ', 'never', 'neither', 'without'], lambda x: contains(lower(sentence), x))) AS c
    FROM stance_rows WHERE sentence IS NOT NULL
),
base AS (
    SELECT dataset, label, c,
           CASE WHEN (a1 AND a2) OR (b1 AND b2) THEN 0 WHEN (a1 AND b2) OR (b1 AND a2) THEN 1 ELSE 2 END AS b
    FROM hits
),
scored AS (
    SELECT dataset AS k1, 0 AS k2, label AS g,
           CASE WHEN c AND b = 0 THEN 1 WHEN c AND b = 1 THEN 0 ELSE b END AS p
    FROM base
),
per_class AS (
    SELECT coalesce(s.k1, p.k1) AS k1, coalesce(s.k2, p.k2) AS k2, coalesce(s.c, p.c) AS label,
           coalesce(s.support, 0) AS support, coalesce(s.tp, 0) AS tp, coalesce(p.n_pred, 0) AS n_pred
    FROM (SELECT k1, k2, g AS c, count(*) AS support, count(*) FILTER (WHERE g = p) AS tp FROM scored GROUP BY k1, k2, g) s
    FULL OUTER JOIN (SELECT k1, k2, p AS c, count(*) AS n_pred FROM scored GROUP BY k1, k2, p) p
      ON s.k1 = p.k1 AND s.k2 = p.k2 AND s.c = p.c
),
metrics AS (
    SELECT *, CASE WHEN n_pred = 0 THEN 0.0 ELSE tp / n_pred END AS precision,
              CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
    FROM per_class
),
f AS (
    SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
    FROM metrics
),
groups AS (
    SELECT k1, k2, sum(tp) / sum(support) AS accuracy, sum(f1 * support) / sum(support) AS weighted_f1,
           avg(precision) AS m_p, avg(recall) AS m_r, avg(f1) AS m_f,
           sum(precision * support) / sum(support) AS w_p, sum(recall * support) / sum(support) AS w_r,
           sum(support) AS n
    FROM f GROUP BY k1, k2
)
SELECT k1 AS dataset, CAST(n AS BIGINT) AS n, accuracy, weighted_f1 FROM groups
