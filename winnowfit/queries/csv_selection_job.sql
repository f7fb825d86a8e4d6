-- Per uploaded pair: the five common features most correlated with the last label.
WITH lines AS (
    SELECT dataset_id, role, line_no,
           row_number() OVER (PARTITION BY dataset_id, role ORDER BY line_no) - 2 AS row_no,
           [trim(field, e' \t\r"') FOR field IN string_split(line, ',')] AS fields
    FROM csv_lines
    WHERE trim(line, e' \t\r') <> ''
),
headers AS (
    SELECT dataset_id, role, fields AS names,
           list_unique([lower(name) FOR name IN fields]) < len(fields) AS doubled
    FROM lines
    WHERE row_no = -1
),
parsed AS (
    SELECT dataset_id, role, line_no, row_no,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                      AND isfinite(TRY_CAST(field AS DOUBLE))
                 THEN TRY_CAST(field AS DOUBLE) END FOR field IN fields] AS numbers
    FROM lines
    WHERE row_no >= 0
),
candidates AS (
    SELECT dataset_id, len(train.names) AS width, test.names[:-7] AS in_test,
           unnest(train.names[:-7]) AS feature, generate_subscripts(train.names[:-7], 1) AS ordinal
    FROM headers AS train JOIN headers AS test USING (dataset_id)
    WHERE train.role = 'train' AND test.role = 'test' AND NOT train.doubled AND NOT test.doubled
      AND len(train.names) > 6 AND len(test.names) > 6
),
scored AS (
    SELECT dataset_id, feature, ordinal, count(*) AS n_train,
           CASE WHEN count(DISTINCT numbers[ordinal]) > 1 AND count(DISTINCT numbers[-1]) > 1
                THEN round(abs(corr(numbers[ordinal], numbers[-1])), 9) END AS strength
    FROM candidates JOIN parsed USING (dataset_id)
    WHERE list_contains(in_test, feature) AND role = 'train' AND len(numbers) = width AND list_count(numbers) = width
    GROUP BY dataset_id, feature, ordinal
),
chosen AS (
    SELECT *
    FROM scored
    WHERE n_train >= 3
    QUALIFY count(*) OVER (PARTITION BY dataset_id) >= 5
        AND row_number() OVER (PARTITION BY dataset_id ORDER BY strength DESC NULLS LAST, ordinal) <= 5
)
SELECT dataset_id, row_number() OVER (PARTITION BY dataset_id ORDER BY ordinal)::INT AS pos, feature, n_train
FROM chosen
