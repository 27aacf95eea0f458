WITH visits AS (
    SELECT sourcesystemkey, customer_id, date,
           date_trunc('month', min(date) OVER (PARTITION BY customer_id))::DATE AS cohort
    FROM sales
    WHERE customer_id IS NOT NULL AND calendar_year IS NOT NULL
),
sizes AS (
    SELECT sourcesystemkey, cohort, count(DISTINCT customer_id) AS cohort_size
    FROM visits
    GROUP BY ALL
),
active AS (
    SELECT sourcesystemkey, cohort, date_diff('month', cohort, date)::INT AS months_since,
           count(DISTINCT customer_id) AS active_customers
    FROM visits
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention
FROM active JOIN sizes USING (sourcesystemkey, cohort)
