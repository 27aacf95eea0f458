SELECT sourcesystemkey, datekey,
       CASE WHEN date IS NULL THEN 'undated' WHEN year(date) < 2000 THEN 'before' ELSE 'after' END
           AS reason,
       count(*) AS fact_rows, count(DISTINCT document_id) AS documents,
       coalesce(sum(totalamount), 0) AS amount
FROM sales
WHERE calendar_year IS NULL
GROUP BY ALL
