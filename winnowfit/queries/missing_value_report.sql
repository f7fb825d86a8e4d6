-- Per column of the wide tables: its unusable cells, and if it ever varies.
WITH samples AS (
    SELECT 'train' AS split, * FROM wide_train UNION ALL BY NAME SELECT 'test' AS split, * FROM wide_test
),
cells AS (
    FROM (SELECT split, row_id, COLUMNS('^(feat|lab|hl)_')::DOUBLE FROM samples)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^(feat|lab|hl)_')))
)
SELECT split, feature AS column_name, if(starts_with(feature, 'feat_'), 'feature', 'label') AS kind,
       count(*) AS n_rows,
       count(*) FILTER (x IS NULL) AS n_null,
       count(*) FILTER (isnan(x)) AS n_nan,
       count(*) FILTER (isinf(x)) AS n_infinite,
       min(row_id) FILTER (isfinite(x) IS NOT TRUE) AS first_bad_row_id,
       count(DISTINCT x) FILTER (isfinite(x)) < 2 AS is_constant
FROM cells
GROUP BY split, feature
