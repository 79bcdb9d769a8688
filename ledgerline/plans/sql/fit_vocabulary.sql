-- Words of the pre-2020 stance sentences ranked by count, ties by first occurrence; ids 2 to 1999.
WITH s AS (
    SELECT sent_id,
           list_filter(string_split(regexp_replace(lower(sentence), '[!"#$%&()*+,\-./:;<=>?@\[\\\]^_`{|}~\t\n]', '', 'g'), ' '),
                       lambda w: w <> '') AS words
    FROM stance_rows WHERE sentence IS NOT NULL AND year < 2020
),
p AS (SELECT sent_id, words, generate_subscripts(words, 1) AS pos FROM s),
w AS (SELECT sent_id, pos, words[pos] AS token FROM p),
c AS (SELECT token, count(*) AS count, min(sent_id * 1000000 + pos) AS first_seen FROM w GROUP BY token),
r AS (SELECT token, count, row_number() OVER (ORDER BY count DESC, first_seen) AS rn FROM c)
SELECT token, CAST(rn + 1 AS INTEGER) AS token_id, count FROM r WHERE rn <= 1998
