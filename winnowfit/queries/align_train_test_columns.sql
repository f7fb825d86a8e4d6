-- Per uploaded pair: the features both files have, and those that either one loses.
WITH lines AS (
    SELECT dataset_id, role, line_no,
           row_number() OVER (PARTITION BY dataset_id, role ORDER BY line_no) - 2 AS row_no,
           [trim(field, e' \t\r"') FOR field IN string_split(line, ',')] AS fields
    FROM csv_lines
    WHERE trim(line, e' \t\r') <> ''
),
headers AS (
    SELECT dataset_id, role, fields[:-7] AS features, fields[-6:] AS labels
    FROM lines
    WHERE row_no = -1 AND len(fields) > 6
)
SELECT dataset_id,
       [name FOR name IN train.features IF list_contains(test.features, name)] AS common,
       [name FOR name IN train.features IF NOT list_contains(test.features, name)] AS train_only,
       [name FOR name IN test.features IF NOT list_contains(train.features, name)] AS test_only,
       train.features <> test.features AS features_differ,
       train.labels <> test.labels AS labels_differ
FROM headers AS train JOIN headers AS test USING (dataset_id)
WHERE train.role = 'train' AND test.role = 'test'
