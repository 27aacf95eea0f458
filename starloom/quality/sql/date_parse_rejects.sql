WITH rejects AS (
    SELECT table_name, column_name, cell AS raw_value, count(*) AS row_count,
           trim(cell, ' ') AS text
    FROM extract_cells
    WHERE is_timestamp AND cell IS NOT NULL AND moment IS NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (text),
       CASE WHEN regexp_full_match(text, '\d\d/\d\d/\d{4}') AND text NOT LIKE '%0000'
                THEN try_strptime(text, '%m/%d/%Y')
            WHEN regexp_full_match(text, '\d{8}') AND text NOT LIKE '0000%'
                THEN try_strptime(text, '%Y%m%d')
       END::DATE AS recovered
FROM rejects
