-- Per stance dataset and seed: floor(0.2 n) validation rows by seeded hash order, the rest training.
WITH rows AS (SELECT dataset, sent_id, label FROM stance_rows WHERE sentence IS NOT NULL),
s AS (SELECT unnest([5768, 78516, 944601]) AS seed),
h AS (SELECT dataset, seed, sent_id, label, CAST(('0x' || substr(md5('0:' || seed || ':' || dataset || ':' || sent_id), 1, 15)) AS BIGINT) AS hv FROM rows, s),
r AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, seed ORDER BY hv, sent_id) - 1 AS pos,
           count(*) OVER (PARTITION BY dataset, seed) AS n
    FROM h
)
SELECT dataset, CAST(seed AS INTEGER) AS seed, sent_id, label,
       CASE WHEN pos < floor(n * 0.2) THEN 'validation' ELSE 'train' END AS split
FROM r
