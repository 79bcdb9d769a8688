-- Question plus context in the gold-evidence mode and the no-retriever mode (text, then body table rows).
WITH d AS (SELECT DISTINCT * FROM reports),
u AS (SELECT * FROM d WHERE qa IS NOT NULL AND id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
ctx AS (
    SELECT id, 'gold' AS mode, qa.question AS question,
           array_to_string(list_transform(qa.gold_inds, lambda g: coalesce(g.text, '') || ' '), '') AS raw
    FROM u
    UNION ALL
    SELECT id, 'none', qa.question,
           array_to_string(coalesce(pre_text, []::VARCHAR[]), ' ') || ' ' || array_to_string(coalesce(post_text, []::VARCHAR[]), ' ') || ' '
           || array_to_string(list_transform(CASE WHEN len("table") > 1 THEN "table"[2:] ELSE []::VARCHAR[][] END, lambda r:
                  regexp_replace(regexp_replace(
                      CASE WHEN coalesce("table"[1][1], '') <> '' THEN "table"[1][1] || ' ' ELSE '' END
                      || array_to_string(list_transform(range(1, least(len("table"[1]), len(r))), lambda j:
                             'the ' || coalesce(r[1], '') || ' of ' || coalesce("table"[1][j + 1], '') || ' is '
                             || coalesce(r[j + 1], '') || ' ; '), ''),
                      ' {2,}', ' ', 'g'), '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), '')
    FROM u
)
SELECT id, mode,
       question || ' [SEP] ' || regexp_replace(
           replace(replace(regexp_replace(raw, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '. . . . . .', ''), '* * * * * *', ''),
           '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS input_text
FROM ctx
