-- The test samples, standardised by the statistics of the training samples.
WITH features AS (
    SELECT name AS feature, cid AS ordinal FROM pragma_table_info('train_samples') WHERE starts_with(name, 'feat_')
),
cells AS (
    FROM (SELECT COLUMNS('^feat_')::DOUBLE FROM train_samples)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
),
statistics AS (
    SELECT feature, count(x) AS n, favg(x) AS mean, if(min(x) = max(x), 0, stddev_pop(x)) AS std
    FROM (SELECT feature, if(isfinite(x), x, NULL) AS x FROM cells)
    GROUP BY feature
),
test_cells AS (
    FROM (SELECT row_id, hl_10, COLUMNS('^feat_')::DOUBLE FROM test_samples)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
)
SELECT row_id, list(if(isfinite(x), (x - mean) / if(std = 0, 1, std), NULL) ORDER BY ordinal) AS scaled, hl_10
FROM test_cells JOIN statistics USING (feature) JOIN features USING (feature)
GROUP BY row_id, hl_10
