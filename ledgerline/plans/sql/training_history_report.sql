-- Monitored validation macro F1 per epoch, whether it beats every earlier epoch, and the best epoch.
WITH d AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, loss ASC) AS rn
        FROM run_history
    ) WHERE rn = 1
),
v AS (
    SELECT run_id, epoch, val_macro_f1 AS value,
           max(val_macro_f1) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best,
           max(val_macro_f1) OVER (PARTITION BY run_id) AS top
    FROM d
)
SELECT run_id, epoch, value,
       CASE WHEN value IS NULL THEN false WHEN prev_best IS NULL THEN true ELSE value > prev_best END AS improved,
       CAST(min(CASE WHEN value = top THEN epoch END) OVER (PARTITION BY run_id) AS INTEGER) AS best_epoch
FROM v
