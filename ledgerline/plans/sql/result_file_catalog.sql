-- Dataset and model parsed from each result file name, with row and setting counts.
WITH r AS (
    SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS fname FROM run_results
),
p AS (
    SELECT *,
           CASE WHEN regexp_full_match(fname, 'final_(.+)_([^_]+)\.xlsx') THEN regexp_extract(fname, '^final_(.+)_([^_]+)\.xlsx$', 1) END AS file_dataset,
           CASE WHEN regexp_full_match(fname, 'final_(.+)_([^_]+)\.xlsx') THEN regexp_extract(fname, '^final_(.+)_([^_]+)\.xlsx$', 2) END AS file_model
    FROM r
)
SELECT source_file, any_value(file_dataset) AS file_dataset, any_value(file_model) AS file_model,
       count(*) AS n_rows,
       count(DISTINCT struct_pack(d := dataset, m := model, s := seed, l := learning_rate, b := batch_size)) AS n_settings,
       coalesce(bool_and(dataset = file_dataset AND model = file_model), false) AS consistent
FROM p
GROUP BY source_file
