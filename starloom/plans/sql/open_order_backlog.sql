WITH worth AS (
    SELECT document_id AS orderid, sum(totalamount) AS amount
    FROM all_lines WHERE sourcesystemkey = 'NWD' GROUP BY 1
),
waiting AS (
    SELECT shipvia, amount, placed.day AS ordered, due.day AS required,
           unnest(generate_series(greatest(placed.day, DATE '2000-01-01'),
                                  least(sent.day - 1, DATE '2030-12-31'),
                                  INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT DISTINCT ON (orderid) * FROM goods_orders)
    JOIN parsed placed ON placed.raw = orderdate
    LEFT JOIN parsed sent ON sent.raw = shippeddate
    LEFT JOIN parsed due ON due.raw = requireddate
    LEFT JOIN worth USING (orderid)
)
SELECT date, shipvia, count(*) AS open_orders,
       coalesce(sum(amount), 0)::DECIMAL(38, 4) AS open_amount,
       count(*) FILTER (required < date) AS overdue_orders,
       (date - min(ordered))::INT AS oldest_days
FROM waiting
GROUP BY date, shipvia
