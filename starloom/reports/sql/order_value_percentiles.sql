WITH document_values AS (
    SELECT sourcesystemkey, calendar_year, document_id, coalesce(sum(totalamount), 0) AS amount
    FROM sales
    GROUP BY ALL
),
sorted AS (
    SELECT sourcesystemkey, calendar_year AS year, count(*) AS documents,
           list(amount ORDER BY amount) AS amounts
    FROM document_values
    GROUP BY ALL
)
SELECT * EXCLUDE (amounts), amounts[ceil(0.5 * documents)::INT] AS p50,
       amounts[ceil(0.9 * documents)::INT] AS p90, amounts[ceil(0.99 * documents)::INT] AS p99,
       amounts[documents] AS max_value
FROM sorted
