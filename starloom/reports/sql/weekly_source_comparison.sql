SELECT date_trunc('week', date)::DATE AS week_start, weekofyear(date)::INT AS week,
       coalesce(sum(totalamount) FILTER (sourcesystemkey = 'CHN'), 0) AS chn_amount,
       coalesce(sum(totalamount) FILTER (sourcesystemkey = 'NWD'), 0) AS nwd_amount,
       coalesce(sum(totalamount) FILTER (sourcesystemkey = 'CHN' AND isodow(date) > 5), 0)
           AS chn_weekend,
       coalesce(sum(totalamount) FILTER (sourcesystemkey = 'NWD' AND isodow(date) > 5), 0)
           AS nwd_weekend
FROM sales
WHERE calendar_year IS NOT NULL
GROUP BY ALL
