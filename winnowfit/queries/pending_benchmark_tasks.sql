-- The tasks whose result files are missing, and the step that each needs next.
WITH defaults AS (
    SELECT ['lasso', 'elasticnet', 'randomforest', 'lgbm', 'informationgain', 'relieff',
            'rfe_svm', 'rfe_rf', 'mrmr', 'kbest_f', 'boruta'] AS all_methods,
           [100, 200, 400, 600, 800] AS all_sizes
),
entries AS (
    SELECT DISTINCT list_name, trim(line, e' \t\r') AS entry
    FROM algorithm_lists, unnest(string_split(content, e'\n')) AS lines (line)
    WHERE entry <> '' AND NOT starts_with(entry, '#')
),
tasks AS (
    SELECT DISTINCT run_id, method, k, entry, method || '/' || method || '_top_' || k AS stem
    FROM run_requests, defaults, entries,
         unnest(coalesce(methods, all_methods)) AS each_method (method),
         unnest(coalesce(sizes, all_sizes)) AS each_size (k)
    WHERE entries.list_name = coalesce(nullif(run_requests.list_name, ''), 'list')
      AND skip_training IS NOT TRUE AND method IS NOT NULL AND k IS NOT NULL
),
present AS (
    SELECT run_id, path
    FROM output_files
    QUALIFY row_number() OVER (PARTITION BY run_id, path ORDER BY modified_at DESC, size_bytes DESC) = 1
        AND size_bytes > 0
),
folders AS (
    SELECT run_id, list(path) AS paths FROM present GROUP BY run_id
)
SELECT run_id, method, k, entry,
       if(list_has_all(paths, [stem || '_train.csv', stem || '_test.csv']), 'train', 'select') AS next_step
FROM tasks LEFT JOIN folders USING (run_id)
WHERE list_has_all(paths, [stem || '_result/result.' || entry, stem || '_result/param_' || entry || '.csv']) IS NOT TRUE
