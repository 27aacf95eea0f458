-- Every window of 13 words is spelled out and compared with the earliest document that holds it.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words
    FROM documents
),
placed AS (
    SELECT row_id, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
windows AS (
    SELECT row_id, doc_id, place, string_agg(word, ' ') OVER ahead AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
),
removed AS (
    SELECT row_id, unnest(range(place, place + 13)) AS place
    FROM (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage))
),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)
