-- Models ranked per dataset by the test F1 of their best validation setting.
WITH merged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dataset, model, seed, learning_rate, batch_size
            ORDER BY written_at DESC, val_f1 DESC NULLS LAST, test_f1 DESC NULLS LAST,
                     val_cross_entropy DESC NULLS LAST, val_accuracy DESC NULLS LAST, test_cross_entropy DESC NULLS LAST,
                     test_accuracy DESC NULLS LAST) AS rn
        FROM run_results
    ) WHERE rn = 1
),
s AS (
    SELECT dataset, model, learning_rate, batch_size, avg(val_f1) AS mean_val_f1, avg(test_f1) AS mean_test_f1
    FROM merged GROUP BY dataset, model, learning_rate, batch_size
),
best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model
                                                ORDER BY mean_val_f1 DESC NULLS LAST, learning_rate, batch_size) AS pick
                   FROM s) WHERE pick = 1
)
SELECT dataset, model,
       CAST(row_number() OVER (PARTITION BY dataset ORDER BY mean_test_f1 DESC NULLS LAST, model) AS INTEGER) AS rank,
       mean_test_f1,
       max(mean_test_f1) OVER (PARTITION BY dataset) - mean_test_f1 AS gap_to_best
FROM best
