WITH stored AS (
    SELECT sourcesystemkey, date, 1 AS load_number, totalamount
    FROM sales
    WHERE year(date) IS DISTINCT FROM 2023
    UNION ALL
    SELECT sourcesystemkey, date, 2, totalamount
    FROM (SELECT DISTINCT * FROM all_lines)
    JOIN (SELECT DISTINCT * FROM all_headers) USING (sourcesystemkey, document_id)
    WHERE year(date) = 2023
)
SELECT sourcesystemkey, year(date)::INT AS year, load_number, count(*) AS fact_rows,
       coalesce(sum(totalamount), 0) AS amount
FROM stored
GROUP BY ALL
