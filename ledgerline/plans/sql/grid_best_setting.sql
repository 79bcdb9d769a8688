-- Best learning rate and batch size per dataset and model by mean validation F1 over seeds.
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
    SELECT dataset, model, learning_rate, batch_size, avg(val_f1) AS mean_val_f1, avg(test_f1) AS mean_test_f1,
           stddev_samp(test_f1) AS std_test_f1
    FROM merged GROUP BY dataset, model, learning_rate, batch_size
)
SELECT dataset, model, learning_rate, batch_size, mean_val_f1, mean_test_f1, std_test_f1
FROM (SELECT *, row_number() OVER (PARTITION BY dataset, model
                                   ORDER BY mean_val_f1 DESC NULLS LAST, learning_rate, batch_size) AS pick FROM s)
WHERE pick = 1
