-- The good lines of all usable files, as numbers.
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
)
SELECT dataset_id, role, row_no, numbers[:-7] AS features, numbers[-6:] AS labels, numbers[-1] AS target
FROM headers JOIN parsed USING (dataset_id, role)
WHERE NOT doubled AND len(names) > 6 AND len(numbers) = len(names) AND list_count(numbers) = len(names)
