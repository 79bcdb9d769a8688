-- Texts that a raw labelled source gives two or more distinct labels.
WITH r AS (
    SELECT 'sentiment' AS source, sentences AS text, labels AS label FROM sentiment_rows
    UNION ALL
    SELECT 'headline', news, price_sentiment FROM headline_rows
)
SELECT source, text, count(*) AS n_rows, list_sort(list_distinct(list(label))) AS labels
FROM r
WHERE text IS NOT NULL AND label IS NOT NULL
GROUP BY source, text
HAVING count(DISTINCT label) >= 2
