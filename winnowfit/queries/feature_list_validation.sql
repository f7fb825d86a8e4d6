-- Per hand-kept feature set: the names that the sample tables lack.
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
)
SELECT method, set_name, count(feature)::INT AS n_features, count(*) FILTER (NOT in_train)::INT AS n_missing,
       coalesce(list(feature ORDER BY pos) FILTER (NOT in_train), [])[:5] AS first_missing,
       coalesce(list(feature ORDER BY pos) FILTER (in_train AND NOT in_test), []) AS not_in_test,
       n_missing = 0 AND count(*) FILTER (in_train AND in_test) > 0 AS usable
FROM members
GROUP BY method, set_name
