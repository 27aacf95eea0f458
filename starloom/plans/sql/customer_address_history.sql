WITH dated AS (
    SELECT DISTINCT orderid, customerid, moment, shipaddress, shipcity, shipcountry,
           to_json([shipaddress, shipcity, shipcountry])::VARCHAR AS place
    FROM goods_orders JOIN parsed ON raw = orderdate
    WHERE customerid IS NOT NULL
),
flagged AS (
    SELECT *, place IS DISTINCT FROM
              lag(place) OVER (PARTITION BY customerid ORDER BY moment, orderid) AS moved
    FROM dated
),
numbered AS (
    SELECT *,
           (sum(moved::INT) OVER (PARTITION BY customerid ORDER BY moment, orderid))::INT AS version
    FROM flagged
),
versions AS (
    SELECT 'NWD_' || customerid AS customer_id, version, shipaddress AS address, shipcity AS city,
           shipcountry AS country, min(moment) AS valid_from, count(*) AS order_count
    FROM numbered
    GROUP BY ALL
)
SELECT * EXCLUDE (order_count),
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to,
       valid_to IS NULL AS is_current, order_count
FROM versions
