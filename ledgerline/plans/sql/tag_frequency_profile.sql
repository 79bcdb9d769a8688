-- Positions and sentences per gold tag id, task and split.
WITH e AS (SELECT task, split, sent_id, unnest(tags) AS tag_id FROM tagged_sentences)
SELECT task, split, tag_id, count(*) AS n_positions, count(DISTINCT sent_id) AS n_sentences
FROM e
GROUP BY task, split, tag_id
