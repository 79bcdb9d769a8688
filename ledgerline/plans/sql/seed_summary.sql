-- Mean and population deviation over seeds of test accuracy and F1 per setting.
WITH merged AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY dataset, model, seed, learning_rate, batch_size
            ORDER BY written_at DESC, val_f1 DESC NULLS LAST, test_f1 DESC NULLS LAST,
                     val_cross_entropy DESC NULLS LAST, val_accuracy DESC NULLS LAST, test_cross_entropy DESC NULLS LAST,
                     test_accuracy DESC NULLS LAST) AS rn
        FROM run_results
    ) WHERE rn = 1
)
SELECT dataset, model, learning_rate, batch_size, count(*) AS n_seeds,
       avg(test_accuracy) AS acc_mean, stddev_pop(test_accuracy) AS acc_std,
       avg(test_f1) AS f1_mean, stddev_pop(test_f1) AS f1_std
FROM merged GROUP BY dataset, model, learning_rate, batch_size
