-- Labelled headlines (first row per text and label, 'none' dropped) cut 80/10/10 by seed-42 hash order.
WITH c AS (
    SELECT min(row_no) AS row_no, news AS text, price_sentiment AS label_name
    FROM headline_rows WHERE news IS NOT NULL AND price_sentiment IS NOT NULL
    GROUP BY news, price_sentiment
),
h AS (
    SELECT row_no, text, CASE label_name WHEN 'negative' THEN 0 WHEN 'neutral' THEN 1 WHEN 'positive' THEN 2 END AS label,
           CAST(('0x' || substr(md5('42:' || row_no), 1, 15)) AS BIGINT) AS hv
    FROM c WHERE label_name <> 'none'
),
r AS (SELECT *, row_number() OVER (ORDER BY hv, row_no) - 1 AS pos, count(*) OVER () AS n FROM h)
SELECT row_no, text, label,
       CASE WHEN pos < floor(n * 0.8) THEN 'train' WHEN pos < floor(n * 0.9) THEN 'validation' ELSE 'test' END AS split
FROM r
