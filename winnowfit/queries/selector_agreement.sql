-- The overlap of any two methods' sets, over the runs that have both.
WITH sets AS (
    SELECT run_id, method, set_name, list(DISTINCT feature) AS features
    FROM selection_log
    WHERE feature IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT set_name, a.method AS method_a, b.method AS method_b,
           len(list_intersect(a.features, b.features)) / list_unique(a.features || b.features) AS jaccard
    FROM sets AS a JOIN sets AS b USING (run_id, set_name)
    WHERE a.method < b.method
)
SELECT set_name, method_a, method_b, count(*) AS n_runs, avg(jaccard) AS mean_jaccard,
       count(*) FILTER (jaccard = 1) AS n_identical, count(*) FILTER (jaccard = 0) AS n_disjoint
FROM compared
GROUP BY ALL
