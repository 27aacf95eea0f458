SELECT datekey, group_id AS categorykey, count(*) AS fact_rows,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(totalamount), 0) AS amount
FROM sales
WHERE sourcesystemkey = 'NWD'
GROUP BY ALL
