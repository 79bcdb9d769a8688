-- Every stance sentence as ids of the pre-2020 vocabulary, 1 for words outside it.
WITH clean AS (
    SELECT sent_id, year,
           list_filter(string_split(regexp_replace(lower(sentence), '[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]', '', 'g'), ' '),
                       lambda w: w <> '') AS words
    FROM stance_rows WHERE sentence IS NOT NULL
),
tp AS (SELECT sent_id, words, generate_subscripts(words, 1) AS pos FROM clean WHERE year < 2020),
tw AS (SELECT sent_id, pos, words[pos] AS token FROM tp),
c AS (SELECT token, count(*) AS n, min(sent_id * 1000000 + pos) AS first_seen FROM tw GROUP BY token),
vocab AS (
    SELECT token, rn + 1 AS token_id
    FROM (SELECT token, row_number() OVER (ORDER BY n DESC, first_seen) AS rn FROM c) WHERE rn <= 1998
),
p AS (SELECT sent_id, words, generate_subscripts(words, 1) AS pos FROM clean),
e AS (
    SELECT p.sent_id, list(coalesce(v.token_id, 1) ORDER BY p.pos) AS ids
    FROM p LEFT JOIN vocab v ON v.token = p.words[p.pos]
    GROUP BY p.sent_id
)
SELECT clean.sent_id, CAST(coalesce(e.ids, []) AS INTEGER[]) AS ids, CAST(len(clean.words) AS INTEGER) AS length
FROM clean LEFT JOIN e ON e.sent_id = clean.sent_id
