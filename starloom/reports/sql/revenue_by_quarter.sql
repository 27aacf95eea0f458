SELECT sourcesystemkey, calendar_year AS year,
       CASE WHEN calendar_year IS NOT NULL THEN quarter(date)::INT END AS quarter,
       count(*) AS fact_rows, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(totalamount), 0) AS amount
FROM sales
GROUP BY ALL
