-- Rows per split after cleaning: 80/10/10 cuts of the sentence sources, 80/20 per stance dataset and seed.
WITH counts AS (
    SELECT 'sentiment' AS source, count(*) AS n
    FROM (SELECT DISTINCT sentences FROM sentiment_rows WHERE sentences IS NOT NULL AND labels IS NOT NULL)
    UNION ALL
    SELECT 'headline', count(*)
    FROM (SELECT DISTINCT news, price_sentiment FROM headline_rows
          WHERE news IS NOT NULL AND price_sentiment IS NOT NULL AND price_sentiment <> 'none')
),
stance AS (SELECT dataset, count(*) AS n FROM stance_rows WHERE sentence IS NOT NULL GROUP BY dataset),
seeds AS (SELECT unnest([5768, 78516, 944601]) AS seed)
SELECT source, NULL::VARCHAR AS dataset, NULL::INTEGER AS seed, 'train' AS split, CAST(floor(n * 0.8) AS BIGINT) AS n_rows FROM counts
UNION ALL
SELECT source, NULL, NULL, 'validation', CAST(floor(n * 0.9) - floor(n * 0.8) AS BIGINT) FROM counts
UNION ALL
SELECT source, NULL, NULL, 'test', CAST(n - floor(n * 0.9) AS BIGINT) FROM counts
UNION ALL
SELECT 'stance', dataset, seed, 'validation', CAST(floor(n * 0.2) AS BIGINT) FROM stance, seeds
UNION ALL
SELECT 'stance', dataset, seed, 'train', CAST(n - floor(n * 0.2) AS BIGINT) FROM stance, seeds
