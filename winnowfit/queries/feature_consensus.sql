-- Per dataset: the ten features that most of its sets hold.
WITH members AS (
    SELECT DISTINCT dataset_id, run_id, method, set_name, feature
    FROM selection_log JOIN run_requests USING (run_id)
    WHERE feature IS NOT NULL AND dataset_id IS NOT NULL
),
totals AS (
    SELECT dataset_id, count(DISTINCT (run_id, method, set_name)) AS all_sets FROM members GROUP BY ALL
),
counted AS (
    SELECT dataset_id, feature, count(*) AS n_sets, count(DISTINCT method)::INT AS n_methods FROM members GROUP BY ALL
)
SELECT dataset_id,
       row_number() OVER (PARTITION BY dataset_id ORDER BY n_sets DESC, n_methods DESC, feature)::INT AS place,
       feature, n_sets, n_methods, n_sets / all_sets AS share
FROM counted JOIN totals USING (dataset_id)
QUALIFY place <= 10
