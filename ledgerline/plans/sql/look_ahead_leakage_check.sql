-- Stance sentences present on both sides of the 2020 cutoff within one dataset.
SELECT dataset, sentence,
       count(*) FILTER (WHERE year < 2020) AS n_train,
       count(*) FILTER (WHERE year >= 2020) AS n_test,
       max(year) FILTER (WHERE year < 2020) AS last_train_year,
       min(year) FILTER (WHERE year >= 2020) AS first_test_year
FROM stance_rows
WHERE sentence IS NOT NULL AND year IS NOT NULL
GROUP BY dataset, sentence
HAVING count(*) FILTER (WHERE year < 2020) > 0 AND count(*) FILTER (WHERE year >= 2020) > 0
