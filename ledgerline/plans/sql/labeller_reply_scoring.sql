-- Decoded labeller replies: accuracy and weighted F1 per dataset and seed, then mean and spread over seeds.
WITH scored AS (
    SELECT dataset AS k1, seed AS k2, true_label AS g,
           CASE WHEN starts_with(text_output, 'DOVISH') THEN 0 WHEN starts_with(text_output, 'HAWKISH') THEN 1 ELSE 2 END AS p
    FROM labeller_replies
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
SELECT k1 AS dataset, count(*) AS n_seeds, avg(accuracy) AS accuracy_mean, stddev_pop(accuracy) AS accuracy_std,
       avg(weighted_f1) AS f1_mean, stddev_pop(weighted_f1) AS f1_std
FROM groups GROUP BY k1
