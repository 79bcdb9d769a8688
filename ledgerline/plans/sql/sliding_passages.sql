-- Windows of 200 words every 30 words over pre-text, body table rows and post-text, fillers removed.
WITH d AS (SELECT DISTINCT * FROM reports),
u AS (SELECT * FROM d WHERE "table" IS NOT NULL AND id IN (SELECT id FROM d GROUP BY id HAVING count(*) = 1)),
t AS (
    SELECT id,
           array_to_string(coalesce(pre_text, []::VARCHAR[]), ' ') || ' '
           || regexp_replace(array_to_string(list_transform(CASE WHEN len("table") > 1 THEN "table"[2:] ELSE []::VARCHAR[][] END, lambda r:
                  regexp_replace(regexp_replace(
                      CASE WHEN coalesce("table"[1][1], '') <> '' THEN "table"[1][1] || ' ' ELSE '' END
                      || array_to_string(list_transform(range(1, least(len("table"[1]), len(r))), lambda j:
                             'the ' || coalesce(r[1], '') || ' of ' || coalesce("table"[1][j + 1], '') || ' is '
                             || coalesce(r[j + 1], '') || ' ; '), ''),
                      ' {2,}', ' ', 'g'), '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') || ' '), ''), '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
           || ' ' || array_to_string(coalesce(post_text, []::VARCHAR[]), ' ') AS raw
    FROM u
),
w AS (SELECT id, string_split(replace(replace(raw, '. . . . . .', ''), '* * * * * *', ''), ' ') AS words FROM t),
s AS (SELECT id, words, unnest(range(0, len(words) - 1, 30)) AS start FROM w)
SELECT id, CAST(start AS INTEGER) AS start, array_to_string(words[start + 1:start + 200], ' ') AS text FROM s
