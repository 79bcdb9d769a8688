-- Mean test F1 of each seed's best-by-validation run per dataset and model.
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
picked AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY dataset, model, seed
                                     ORDER BY val_f1 DESC, learning_rate, batch_size) AS pick
        FROM merged WHERE val_f1 IS NOT NULL
    ) WHERE pick = 1
)
SELECT dataset, model, count(*) AS n_seeds, avg(test_f1) AS mean_test_f1 FROM picked GROUP BY dataset, model
