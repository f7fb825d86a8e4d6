-- The eight metrics of every model's highest finished attempt.
WITH lines AS (
    SELECT *, isfinite(y_true) AND isfinite(y_pred) AS usable,
           if(usable, y_true, NULL) AS y, if(usable, y_pred, NULL) AS p
    FROM (SELECT DISTINCT * FROM prediction_log)
),
splits AS (
    SELECT run_id, method, set_name, algo, attempt, split, count(y) AS n,
           max(max(written_at) FILTER (usable))
               OVER (PARTITION BY run_id, method, set_name, algo, attempt) AS finished_at,
           avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
           CASE WHEN min(y) < max(y) AND min(p) < max(p) THEN corr(y, p) END AS pcc,
           CASE WHEN min(y) < max(y) THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2
    FROM lines
    GROUP BY run_id, method, set_name, algo, attempt, split
)
SELECT run_id, method, set_name, algo, attempt, cv.finished_at,
       cv.mae AS mae_tr, cv.rmse AS rmse_tr, cv.pcc AS pcc_tr, cv.r2 AS r2_tr,
       test.mae AS mae_te, test.rmse AS rmse_te, test.pcc AS pcc_te, test.r2 AS r2_te
FROM splits AS cv JOIN splits AS test USING (run_id, method, set_name, algo, attempt)
WHERE cv.split = 'cv' AND cv.n > 0 AND test.split = 'test' AND test.n > 0
QUALIFY attempt = max(attempt) OVER (PARTITION BY run_id, method, set_name, algo)
