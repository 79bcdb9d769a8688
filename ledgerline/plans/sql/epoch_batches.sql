-- Batches of 32 training sentences per epoch (0, 1, 2) under the seed-42 hash order; last batch dropped.
WITH t AS (SELECT sent_id FROM tagged_sentences WHERE split = 'train'),
e AS (SELECT unnest([0, 1, 2]) AS epoch),
h AS (SELECT epoch, sent_id, CAST(('0x' || substr(md5('42:' || epoch || ':' || sent_id), 1, 15)) AS BIGINT) AS hv FROM t, e),
r AS (
    SELECT epoch, sent_id, row_number() OVER (PARTITION BY epoch ORDER BY hv, sent_id) - 1 AS pos,
           count(*) OVER (PARTITION BY epoch) AS n
    FROM h
)
SELECT CAST(epoch AS INTEGER) AS epoch, sent_id, CAST(pos // 32 AS INTEGER) AS batch
FROM r WHERE pos // 32 < ceil(n / 32) - 1
