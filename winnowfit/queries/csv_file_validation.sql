-- Per uploaded file: its good and bad lines, the first bad cell and a status.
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
judged AS (
    SELECT dataset_id, role, names, doubled, line_no, names[list_position(numbers, NULL)] AS bad_column,
           CASE WHEN len(numbers) <> len(names) THEN 'wrong_width'
                WHEN list_count(numbers) < len(numbers) THEN 'not_numeric'
                WHEN line_no IS NOT NULL THEN 'good' END AS verdict
    FROM headers LEFT JOIN parsed USING (dataset_id, role)
)
SELECT dataset_id, role, len(names)::INT AS n_columns,
       count(*) FILTER (verdict = 'good') AS n_good,
       count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (verdict = 'not_numeric') AS n_not_numeric,
       min(line_no) FILTER (verdict <> 'good') AS first_bad_line,
       arg_min(bad_column, line_no) FILTER (verdict = 'not_numeric') AS first_bad_column,
       CASE WHEN doubled THEN 'duplicate_names'
            WHEN len(names) <= 6 THEN 'too_few_columns'
            WHEN n_good = 0 THEN 'no_rows'
            WHEN first_bad_line IS NOT NULL THEN 'bad_lines'
            ELSE 'ok' END AS status
FROM judged
GROUP BY dataset_id, role, names, doubled
