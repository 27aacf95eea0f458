WITH timed AS (
    SELECT DISTINCT orderid, shipvia, placed.day AS placed_on, due.day AS due_on,
           sent.day AS sent_on, sent.day - placed.day AS days
    FROM goods_orders
    JOIN parsed placed ON placed.raw = orderdate
    LEFT JOIN parsed due ON due.raw = requireddate
    LEFT JOIN parsed sent ON sent.raw = shippeddate
)
SELECT shipvia, date_trunc('month', placed_on)::DATE AS month, count(*) AS order_count,
       count(*) FILTER (sent_on IS NULL) AS unshipped, count(*) FILTER (days < 0) AS impossible,
       count(*) FILTER (days >= 0 AND sent_on > due_on) AS late,
       avg(days) FILTER (days >= 0) AS mean_days, (max(days) FILTER (days >= 0))::INT AS max_days
FROM timed
GROUP BY ALL
