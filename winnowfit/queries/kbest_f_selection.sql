-- The wide features by their F-test against the target.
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
scored AS (
    SELECT feature, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM cells
    GROUP BY feature
    HAVING n >= 10
),
ranked AS (
    SELECT feature, n, r,
           CASE WHEN r * r > 1 - 1e-14 THEN 'infinity'::DOUBLE ELSE r * r / (1 - r * r) * (n - 2) END AS f_score,
           row_number() OVER (ORDER BY round(abs(r), 11) DESC NULLS LAST, ordinal)::INT AS rank
    FROM scored JOIN features USING (feature)
)
SELECT *, list_min([k FOR k IN [100, 200, 400, 600, 800] IF k >= rank]) AS min_k FROM ranked
