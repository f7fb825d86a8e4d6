-- Per label: the hundred best wide features by F-test.
WITH features AS (
    SELECT name AS feature, cid AS ordinal FROM pragma_table_info('wide_train') WHERE starts_with(name, 'feat_')
),
complete AS (
    FROM wide_train WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN [*COLUMNS('^feat_')]])
),
per_label AS (
    FROM complete UNPIVOT (y FOR label IN (lab_a, lab_b, lab_c, lab_d, lab_e, hl_10)) WHERE isfinite(y)
),
cells AS (
    FROM (SELECT label, y, COLUMNS('^feat_')::DOUBLE FROM per_label)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
),
scored AS (
    SELECT label, feature, count(*) AS n, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM cells
    GROUP BY label, feature
    HAVING n >= 10
)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY round(abs(r), 11) DESC NULLS LAST, ordinal)::INT AS rank,
       feature,
       CASE WHEN r * r > 1 - 1e-14 THEN 'infinity'::DOUBLE ELSE r * r / (1 - r * r) * (n - 2) END AS f_score,
       n
FROM scored JOIN features USING (feature)
QUALIFY rank <= 100
