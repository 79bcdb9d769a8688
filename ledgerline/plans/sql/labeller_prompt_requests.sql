-- One request per stance sentence and seed: the default template with the sentence filled in.
SELECT dataset, CAST(seed AS INTEGER) AS seed, sent_id, label AS true_label,
       replace('Classify the following sentence from a central bank statement as HAWKISH, DOVISH or NEUTRAL.'
               || chr(10) || 'Sentence: {sentence}' || chr(10) || 'Answer:', '{sentence}', sentence) AS prompt
FROM stance_rows, (SELECT unnest([5768, 78516, 944601]) AS seed)
WHERE sentence IS NOT NULL
