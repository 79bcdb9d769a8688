-- For each kind, the best three ranked candidates of that kind in index order, with their texts joined.
WITH cands AS (
    WITH d AS (SELECT DISTINCT * FROM reports),
    u AS (SELECT * FROM d WHERE qa IS NOT NULL AND id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
    s AS (
        SELECT id, qa.question AS question,
               list_concat(coalesce(pre_text, []::VARCHAR[]), coalesce(post_text, []::VARCHAR[])) AS sents, "table"
        FROM u
    ),
    texts AS (SELECT id, question, sents, generate_subscripts(sents, 1) AS i FROM s),
    rows AS (SELECT id, question, "table"[1] AS h, "table"[ri] AS row, ri FROM (
                 SELECT id, question, "table", generate_subscripts("table", 1) AS ri FROM s)),
    lin AS (
        SELECT id, question, ri,
               CASE WHEN coalesce(h[1], '') <> '' THEN h[1] || ' ' ELSE '' END
               || array_to_string(list_transform(range(1, least(len(h), len(row))), lambda j:
                      'the ' || coalesce(row[1], '') || ' of ' || coalesce(h[j + 1], '') || ' is '
                      || coalesce(row[j + 1], '') || ' ; '), '') AS raw
        FROM rows
    )
    SELECT id, 'text_' || CAST(i - 1 AS VARCHAR) AS cand_key, 'text' AS kind, CAST(i - 1 AS INTEGER) AS idx, question,
           sents[i] AS text, -1 AS label
    FROM texts
    UNION ALL
    SELECT id, 'table_' || CAST(ri - 1 AS VARCHAR), 'table', CAST(ri - 1 AS INTEGER), question,
           regexp_replace(regexp_replace(raw, ' {2,}', ' ', 'g'), '^\s+|\s+$', '', 'g'), -1
    FROM lin
),
f AS (SELECT report_id, cand_key, arg_min(logit_1, batch_pos) AS score FROM evidence_scores GROUP BY report_id, cand_key),
k AS (SELECT *, regexp_extract(cand_key, '^(text|table)_', 1) AS kind,
             TRY_CAST(regexp_extract(cand_key, '_([0-9]+)$', 1) AS INTEGER) AS idx FROM f),
r AS (SELECT report_id AS id, cand_key, kind, idx, row_number() OVER (PARTITION BY report_id
             ORDER BY score DESC, CASE WHEN kind = 'text' THEN 0 ELSE 1 END, idx) AS rnk FROM k),
j AS (SELECT r.*, c.text FROM r JOIN cands c ON c.id = r.id AND c.cand_key = r.cand_key),
best AS (SELECT *, row_number() OVER (PARTITION BY id, kind ORDER BY rnk) AS pick FROM j)
SELECT id, kind, list(cand_key ORDER BY idx) AS context_keys, array_to_string(list(text ORDER BY idx), ' ') AS context
FROM best WHERE pick <= 3
GROUP BY id, kind
