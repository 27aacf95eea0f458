SELECT sourcesystemkey, date_trunc('month', date)::DATE AS month, count(*) AS documents,
       count(*) FILTER (day IS NULL) AS unknown_lag, count(*) FILTER (day - date > 1) AS late,
       count(*) FILTER (date_trunc('month', day) > date_trunc('month', date)) AS after_month_end,
       max(day - date)::INT AS max_lag_days
FROM (SELECT DISTINCT * FROM all_headers) LEFT JOIN parsed ON raw = entrytime
WHERE date IS NOT NULL
GROUP BY ALL
