-- Corpus text with markup tags, dot and star fillers removed and runs of spaces collapsed, then trimmed.
WITH c AS (
    SELECT file_id, group_name,
           regexp_replace(
               regexp_replace(
                   replace(replace(regexp_replace(value, '<[^>\n]*>', '', 'g'), '. . . . . .', ''), '* * * * * *', ''),
                   ' {2,}', ' ', 'g'),
               '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
               '', 'g') AS text
    FROM corpus_files
    WHERE value IS NOT NULL
)
SELECT file_id, group_name, text, CAST(length(text) AS BIGINT) AS n_chars FROM c
