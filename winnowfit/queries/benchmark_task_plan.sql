-- Every request's tasks, with the model fits that each stands for.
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
    SELECT DISTINCT run_id, method, k, entry, coalesce(kfold, 5)::BIGINT AS folds, param_opt
    FROM run_requests, defaults, entries,
         unnest(coalesce(methods, all_methods)) AS each_method (method),
         unnest(coalesce(sizes, all_sizes)) AS each_size (k)
    WHERE entries.list_name = coalesce(nullif(run_requests.list_name, ''), 'list')
      AND skip_training IS NOT TRUE AND method IS NOT NULL AND k IS NOT NULL
),
grids (algo, points) AS (
    VALUES ('DTR', 162), ('RFR', 72), ('LR', 0), ('LAS', 12), ('RID', 4), ('ENR', 50),
           ('SVR', 36), ('MLP', 12), ('AD', 9), ('GBR', 6), ('XGB', 0)
),
expanded AS (
    SELECT DISTINCT run_id, method, k, coalesce(algo, upper(entry)) AS algo, points, folds, param_opt
    FROM tasks LEFT JOIN grids ON upper(entry) IN (algo, 'ALL')
)
SELECT run_id, method, k, algo, points IS NOT NULL AS known, coalesce(param_opt = 'Y' AND points > 0, false) AS tuned,
       CASE WHEN tuned THEN folds + 1 + points * folds + 1 WHEN known THEN folds + 1 ELSE 0 END AS n_fits
FROM expanded
