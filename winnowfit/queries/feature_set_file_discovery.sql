-- Each run's train files with their test files, and which are leftovers.
WITH defaults AS (
    SELECT ['lasso', 'elasticnet', 'randomforest', 'lgbm', 'informationgain', 'relieff',
            'rfe_svm', 'rfe_rf', 'mrmr', 'kbest_f', 'boruta'] AS all_methods,
           [100, 200, 400, 600, 800] AS all_sizes
),
files AS (
    SELECT DISTINCT run_id, path FROM output_files
),
wanted AS (
    SELECT DISTINCT run_id, method, coalesce(sizes, all_sizes) AS sizes
    FROM run_requests, defaults, unnest(coalesce(methods, all_methods)) AS each_method (method)
),
found AS (
    SELECT run_id, method, sizes, path AS train_path, left(path, -len('_train.csv')) AS stem
    FROM wanted JOIN files USING (run_id)
    WHERE regexp_full_match(path, regexp_escape(method || '/' || method) || '[^/]*_train\.csv')
)
SELECT found.run_id, method, train_path, string_split(stem, '/')[-1] AS set_label, files.path AS test_path,
       NOT list_contains([method || '_top_' || k FOR k IN sizes], set_label) AS stale
FROM found LEFT JOIN files ON files.run_id = found.run_id AND files.path = stem || '_test.csv'
