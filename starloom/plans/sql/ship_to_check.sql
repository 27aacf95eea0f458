WITH judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN length(rtrim(shipname, ' ')) > 255 THEN 'company' END,
        CASE WHEN length(rtrim(shipaddress, ' ')) > 255 THEN 'address' END,
        CASE WHEN length(rtrim(shipcity, ' ')) > 100 THEN 'city' END,
        CASE WHEN length(rtrim(shippostalcode, ' ')) > 50 THEN 'postalcode' END,
        CASE WHEN length(rtrim(shipcountry, ' ')) > 100 THEN 'country' END) AS violations
    FROM goods_orders
)
SELECT orderid,
       CASE WHEN violations NOT LIKE '%company%' THEN left(shipname, 255) END AS company,
       CASE WHEN violations NOT LIKE '%address%' THEN left(shipaddress, 255) END AS address,
       CASE WHEN violations NOT LIKE '%city%' THEN left(shipcity, 100) END AS city,
       CASE WHEN violations NOT LIKE '%postalcode%' THEN left(shippostalcode, 50) END AS postalcode,
       CASE WHEN violations NOT LIKE '%country%' THEN left(shipcountry, 100) END AS country,
       violations, violations = '' AS accepted
FROM judged
