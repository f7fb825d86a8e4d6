-- The mean and population deviation of each wide feature's finite values.
WITH cells AS (
    FROM (SELECT COLUMNS('^feat_')::DOUBLE FROM wide_train)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^feat_')))
),
statistics AS (
    SELECT feature, count(x) AS n, favg(x) AS mean, if(min(x) = max(x), 0, stddev_pop(x)) AS std
    FROM (SELECT feature, if(isfinite(x), x, NULL) AS x FROM cells)
    GROUP BY feature
)
SELECT *, if(std = 0, 1, std) AS scale FROM statistics
