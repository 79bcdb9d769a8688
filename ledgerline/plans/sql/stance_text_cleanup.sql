-- Stance sentences normalised step by step for the recurrent baseline, with their word counts.
WITH c AS (
    SELECT sent_id,
           regexp_replace(
               replace(replace(replace(replace(replace(replace(replace(sentence, ',', ''), '.', ' '), '—', ' '), 'â€', ''),
                       '  ', ' '), ';', ''), chr(10), ' '),
               '[!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]', '', 'g') AS clean_text
    FROM stance_rows
    WHERE sentence IS NOT NULL
)
SELECT sent_id, clean_text,
       CAST(len(list_filter(regexp_split_to_array(clean_text, '[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'), lambda w: w <> '')) AS INTEGER) AS n_words
FROM c
