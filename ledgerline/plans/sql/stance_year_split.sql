-- Look-ahead-free split: years before 2020 train, 2020 and later test; null years dropped.
SELECT sent_id, dataset, sentence, year, label,
       CASE WHEN year < 2020 THEN 'train' ELSE 'test' END AS split
FROM stance_rows
WHERE year IS NOT NULL
