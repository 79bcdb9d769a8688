-- Tokens cut into 3-code-point pieces ('##' before later pieces), joined by spaces, with every ' ##' removed.
SELECT sent_id,
       replace(array_to_string(flatten(list_transform(tokens, lambda t:
           list_transform(range(0, CAST(ceil(length(t) / 3) AS BIGINT)), lambda i:
               CASE WHEN i > 0 THEN '##' ELSE '' END || substring(t, CAST(i * 3 + 1 AS BIGINT), 3)))), ' '), ' ##', '') AS text
FROM tagged_sentences
