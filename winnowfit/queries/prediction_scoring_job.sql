-- The eight metrics of every model's latest attempt.
WITH lines AS (
    SELECT *, isfinite(y_true) AND isfinite(y_pred) AS usable,
           if(usable, y_true, NULL) AS y, if(usable, y_pred, NULL) AS p
    FROM (SELECT DISTINCT * FROM prediction_log)
),
splits AS (
    SELECT run_id, method, set_name, algo, attempt, split, count(y) AS n,
           avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
           CASE WHEN min(y) < max(y) AND min(p) < max(p) THEN corr(y, p) END AS pcc,
           CASE WHEN min(y) < max(y) THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2
    FROM lines
    GROUP BY run_id, method, set_name, algo, attempt, split
),
latest AS (
    SELECT run_id, method, set_name, algo, max(attempt) AS attempt FROM prediction_log GROUP BY ALL
)
SELECT run_id, method, set_name, algo, attempt, algo || '_' || set_name AS name,
       coalesce(cv.n, 0) AS n_tr, coalesce(test.n, 0) AS n_te,
       cv.mae AS mae_tr, cv.rmse AS rmse_tr, cv.pcc AS pcc_tr, cv.r2 AS r2_tr,
       test.mae AS mae_te, test.rmse AS rmse_te, test.pcc AS pcc_te, test.r2 AS r2_te
FROM latest
LEFT JOIN (FROM splits WHERE split = 'cv') AS cv USING (run_id, method, set_name, algo, attempt)
LEFT JOIN (FROM splits WHERE split = 'test') AS test USING (run_id, method, set_name, algo, attempt)
