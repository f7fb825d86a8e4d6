-- Each run's three best models by held-out error.
WITH splits AS (
    SELECT run_id, method, set_name, algo, attempt, split, sqrt(avg((p - y) * (p - y))) AS rmse,
           CASE WHEN min(y) < max(y) THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2
    FROM (SELECT DISTINCT *, y_true AS y, y_pred AS p FROM prediction_log)
    WHERE isfinite(y) AND isfinite(p)
    GROUP BY run_id, method, set_name, algo, attempt, split
),
latest AS (
    SELECT run_id, method, set_name, algo, max(attempt) AS attempt FROM prediction_log GROUP BY ALL
)
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY round(test.rmse, 6), method, set_name, algo)::INT AS place,
       method, set_name, algo, test.rmse AS rmse_te, test.r2 AS r2_te, cv.rmse AS rmse_tr,
       count(*) OVER (PARTITION BY run_id)::INT AS n_models
FROM latest
JOIN (FROM splits WHERE split = 'test') AS test USING (run_id, method, set_name, algo, attempt)
LEFT JOIN (FROM splits WHERE split = 'cv') AS cv USING (run_id, method, set_name, algo, attempt)
QUALIFY place <= 3
