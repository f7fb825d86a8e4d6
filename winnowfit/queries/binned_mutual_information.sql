-- The wide features by mutual information with the target over sixteen equal-frequency bins.
WITH features AS (
    SELECT name AS feature, cid AS ordinal FROM pragma_table_info('wide_train') WHERE starts_with(name, 'feat_')
),
complete AS (
    FROM wide_train WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN [*COLUMNS('^(feat_|hl_10)')]])
),
cells AS (
    FROM (SELECT hl_10 AS y, COLUMNS('^feat_')::DOUBLE FROM complete)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
),
binned AS (
    SELECT feature, count(*) OVER (PARTITION BY feature) AS n,
           16 * (rank() OVER (PARTITION BY feature ORDER BY x) - 1) // n AS x_bin,
           16 * (rank() OVER (PARTITION BY feature ORDER BY y) - 1) // n AS y_bin
    FROM cells
),
shares AS (
    SELECT feature, x_bin, count(*) / n AS p,
           sum(p) OVER (PARTITION BY feature, x_bin) * sum(p) OVER (PARTITION BY feature, y_bin) AS if_independent
    FROM binned
    WHERE n >= 10
    GROUP BY feature, n, x_bin, y_bin
),
ranked AS (
    SELECT feature, count(DISTINCT x_bin)::INT AS n_bins, greatest(sum(p * ln(p / if_independent)), 0) AS mi,
           row_number() OVER (ORDER BY round(mi, 12) DESC, ordinal)::INT AS rank
    FROM shares JOIN features USING (feature)
    GROUP BY feature, ordinal
)
SELECT *, list_min([k FOR k IN [100, 200, 400, 600, 800] IF k >= rank]) AS min_k FROM ranked
