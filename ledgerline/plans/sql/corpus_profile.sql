-- Documents, whitespace tokens and longest document per corpus group, plus a total row.
WITH d AS (
    SELECT group_name, len(list_filter(regexp_split_to_array(value, '[ \t\r\n]+'), lambda x: x <> '')) AS n
    FROM corpus_files
    WHERE value IS NOT NULL
)
SELECT group_name, count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS n_tokens, CAST(max(n) AS BIGINT) AS max_tokens
FROM d
GROUP BY ROLLUP (group_name)
