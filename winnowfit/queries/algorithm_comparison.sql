-- How each algorithm places against the others on the same feature sets.
WITH splits AS (
    SELECT run_id, method, set_name, algo, attempt, split, sqrt(avg((p - y) * (p - y))) AS rmse
    FROM (SELECT DISTINCT *, y_true AS y, y_pred AS p FROM prediction_log)
    WHERE isfinite(y) AND isfinite(p)
    GROUP BY run_id, method, set_name, algo, attempt, split
),
latest AS (
    SELECT run_id, method, set_name, algo, max(attempt) AS attempt FROM prediction_log GROUP BY ALL
),
entries AS (
    SELECT algo, test.rmse / nullif(cv.rmse, 0) AS ratio,
           rank() OVER (PARTITION BY run_id, method, set_name ORDER BY round(test.rmse, 6)) AS place
    FROM latest
    JOIN (FROM splits WHERE split = 'test') AS test USING (run_id, method, set_name, algo, attempt)
    JOIN (FROM splits WHERE split = 'cv') AS cv USING (run_id, method, set_name, algo, attempt)
    QUALIFY count(*) OVER (PARTITION BY run_id, method, set_name) > 1
)
SELECT algo, count(*) AS n_contests, count(*) FILTER (place = 1) AS n_wins, avg(place) AS mean_place,
       median(ratio) AS median_error_ratio
FROM entries
GROUP BY algo
