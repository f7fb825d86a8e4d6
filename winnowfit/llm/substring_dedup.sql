WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM split
),
windows AS (
    SELECT *, CASE WHEN place + 34 <= n_words THEN md5(string_agg(word, ' ') OVER ahead) END AS content
    FROM words
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
repeated AS (SELECT content FROM windows GROUP BY content HAVING count(content) > 1),
judged AS (
    SELECT row_no, place, word, count(repeated.content) OVER behind > 0 AS removed
    FROM windows LEFT JOIN repeated USING (content)
    WINDOW behind AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN 34 PRECEDING AND CURRENT ROW)
)
SELECT
    doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN judged USING (row_no)
GROUP BY row_no, doc_id
