-- One row per run setting: latest snapshot, then largest val_f1, then largest test_f1 (nulls last).
SELECT dataset, model, seed, learning_rate, batch_size, val_cross_entropy, val_accuracy, val_f1,
       test_cross_entropy, test_accuracy, test_f1, timezone('UTC', written_at) AS written_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY dataset, model, seed, learning_rate, batch_size
        ORDER BY written_at DESC, val_f1 DESC NULLS LAST, test_f1 DESC NULLS LAST,
                 val_cross_entropy DESC NULLS LAST, val_accuracy DESC NULLS LAST, test_cross_entropy DESC NULLS LAST,
                 test_accuracy DESC NULLS LAST) AS rn
    FROM run_results
)
WHERE rn = 1
