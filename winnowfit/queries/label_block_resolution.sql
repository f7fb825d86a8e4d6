-- Per request: the roles of its train file's columns.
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
requests AS (
    SELECT run_id, names, coalesce(n_label_cols, 6)::BIGINT AS n_labels, nullif(target_col, '') AS target,
           coalesce(nullif(label_col, ''), target) AS label, names[len(names) - n_labels + 1:] AS labels,
           CASE WHEN names IS NULL THEN 'missing_file'
                WHEN n_labels < 1 OR n_labels >= len(names) THEN 'bad_label_count'
                WHEN NOT list_contains(labels, target) THEN 'unknown_target'
                ELSE 'ok' END AS status
    FROM run_requests LEFT JOIN (FROM headers WHERE role = 'train') USING (dataset_id)
)
SELECT run_id, status, (len(names) - n_labels)::INT AS n_features, coalesce(target, labels[-1]) AS selection_target,
       label AS training_label,
       CASE WHEN label IS NOT NULL THEN [name FOR name IN labels IF name <> label] END AS other_labels
FROM requests
WHERE status = 'ok'
UNION ALL BY NAME
SELECT run_id, status FROM requests WHERE status <> 'ok'
