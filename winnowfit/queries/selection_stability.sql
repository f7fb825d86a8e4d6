-- Each wide feature's F-test rank on all rows, and without each fold.
WITH features AS (
    SELECT name AS feature, cid AS ordinal FROM pragma_table_info('wide_train') WHERE starts_with(name, 'feat_')
),
complete AS (
    FROM wide_train WHERE list_bool_and([isfinite(x) IS TRUE FOR x IN [*COLUMNS('^(feat_|hl_10)')]])
),
folded AS (
    SELECT *, ('0x' || md5(row_id || ':42')[:7])::INT % 5 AS fold FROM complete
),
cells AS (
    FROM (SELECT fold, hl_10 AS y, COLUMNS('^feat_')::DOUBLE FROM folded)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
),
scored AS (
    SELECT left_out, feature, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS r
    FROM cells JOIN range(-1, 5) AS folds (left_out) ON fold <> left_out
    WHERE (SELECT count(*) FROM complete) >= 10
    GROUP BY left_out, feature
),
ranked AS (
    SELECT left_out, feature,
           row_number() OVER (PARTITION BY left_out ORDER BY round(abs(r), 11) DESC NULLS LAST, ordinal)::INT AS rank
    FROM scored JOIN features USING (feature)
)
SELECT feature,
       min(rank) FILTER (left_out < 0) AS full_rank,
       min(rank) FILTER (left_out >= 0) AS best_rank,
       max(rank) FILTER (left_out >= 0) AS worst_rank,
       count(*) FILTER (left_out >= 0 AND rank <= 100)::INT AS n_selected
FROM ranked
GROUP BY feature
