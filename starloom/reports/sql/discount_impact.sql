WITH rated AS (
    SELECT *, coalesce(CASE WHEN NOT isnan(discount) THEN discount::VARCHAR END::DECIMAL(18, 4), 0)
                  AS rate
    FROM sales
    WHERE sourcesystemkey = 'NWD'
),
totals AS (
    SELECT year(date)::INT AS year, group_id AS categorykey, count(*) AS fact_rows,
           count(*) FILTER (rate > 0) AS discounted_rows, coalesce(sum(totalamount), 0) AS gross,
           coalesce(sum(round(totalamount * rate, 4)), 0) AS rebate
    FROM rated
    GROUP BY ALL
)
SELECT *, gross - rebate AS net FROM totals
