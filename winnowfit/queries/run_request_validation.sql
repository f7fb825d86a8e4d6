-- Per request: the first reason why it cannot run.
WITH lines AS (
    SELECT dataset_id, role, line_no,
           row_number() OVER (PARTITION BY dataset_id, role ORDER BY line_no) - 2 AS row_no,
           [trim(field, e' \t\r"') FOR field IN string_split(line, ',')] AS fields
    FROM csv_lines
    WHERE trim(line, e' \t\r') <> ''
),
headers AS (
    SELECT dataset_id, role, fields AS names FROM lines WHERE row_no = -1
),
defaults AS (
    SELECT ['lasso', 'elasticnet', 'randomforest', 'lgbm', 'informationgain', 'relieff',
            'rfe_svm', 'rfe_rf', 'mrmr', 'kbest_f', 'boruta'] AS all_methods,
           [100, 200, 400, 600, 800] AS all_sizes
),
requests AS (
    SELECT run_id, dataset_id, coalesce(n_label_cols, 6)::BIGINT AS n_labels, nullif(target_col, '') AS target,
           coalesce(nullif(label_col, ''), target) AS label, coalesce(methods, all_methods) AS methods, all_methods,
           coalesce(sizes, all_sizes) AS sizes, coalesce(nullif(list_name, ''), 'list') AS list_name,
           kfold, skip_training
    FROM run_requests, defaults
),
paired AS (
    SELECT requests.*, train.names AS train, test.names AS test,
           len(list_intersect(train.names[:-n_labels - 1], test.names[:-n_labels - 1])) AS n_common
    FROM requests
    LEFT JOIN (FROM headers WHERE role = 'train') AS train USING (dataset_id)
    LEFT JOIN (FROM headers WHERE role = 'test') AS test USING (dataset_id)
)
SELECT run_id,
       CASE WHEN len([m FOR m IN methods IF list_contains(all_methods, m)]) < greatest(len(methods), 1)
                THEN 'bad_method'
            WHEN train IS NULL OR test IS NULL THEN 'missing_file'
            WHEN n_labels < 1 OR n_labels >= len(train) OR n_labels >= len(test) THEN 'bad_label_count'
            WHEN NOT list_contains(train[-n_labels:], target) THEN 'unknown_target'
            WHEN len([k FOR k IN sizes IF k BETWEEN 1 AND n_common]) < greatest(len(sizes), 1) THEN 'bad_size'
            WHEN skip_training THEN 'ok'
            WHEN label IS NULL THEN 'no_label'
            WHEN content IS NULL THEN 'missing_list'
            WHEN NOT (list_contains(train, label) AND list_contains(test, label)) THEN 'unknown_label'
            WHEN kfold < 2 THEN 'bad_kfold'
            ELSE 'ok' END AS status
FROM paired LEFT JOIN algorithm_lists USING (list_name)
