-- The metrics of every attempt and split once all prediction lines have arrived.
WITH lines AS (
    SELECT *, isfinite(y_true) AND isfinite(y_pred) AS usable,
           if(usable, y_true, NULL) AS y, if(usable, y_pred, NULL) AS p
    FROM (SELECT DISTINCT * FROM prediction_log)
)
SELECT run_id, method, set_name, algo, attempt, split, count(y) AS n, count(*) - count(y) AS n_bad,
       avg(abs(p - y)) AS mae, sqrt(avg((p - y) * (p - y))) AS rmse,
       CASE WHEN min(y) < max(y) AND min(p) < max(p) THEN corr(y, p) END AS pcc,
       CASE WHEN min(y) < max(y) THEN 1 - avg((p - y) * (p - y)) / var_pop(y) END AS r2,
       max(written_at) AS last_written_at
FROM lines
GROUP BY run_id, method, set_name, algo, attempt, split
