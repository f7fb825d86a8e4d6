-- Every sample with the values of each usable hand-kept feature set.
WITH train_features AS (
    SELECT name AS feature FROM pragma_table_info('train_samples') WHERE starts_with(name, 'feat_')
),
test_features AS (
    SELECT name AS feature FROM pragma_table_info('test_samples') WHERE starts_with(name, 'feat_')
),
members AS (
    SELECT method, set_name, feature, min(pos) AS pos,
           feature IN (SELECT feature FROM train_features) AS in_train,
           feature IN (SELECT feature FROM test_features) AS in_test
    FROM feature_lists
    GROUP BY method, set_name, feature
),
used AS (
    FROM members QUALIFY in_test AND bool_and(in_train) OVER (PARTITION BY method, set_name)
),
samples AS (
    SELECT *, [lab_a, lab_b, lab_c, lab_d, lab_e, hl_10] AS labels
    FROM (SELECT 'train' AS split, * FROM train_samples UNION ALL BY NAME SELECT 'test' AS split, * FROM test_samples)
),
cells AS (
    FROM (SELECT split, row_id, labels, COLUMNS('^feat_')::DOUBLE FROM samples)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
)
SELECT method, set_name, split, row_id, list(x ORDER BY pos) AS features, first(labels) AS labels
FROM used JOIN cells USING (feature)
GROUP BY method, set_name, split, row_id
