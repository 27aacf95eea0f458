SELECT 'CHN' AS sourcesystemkey, invoiceid AS document_id, day AS date,
       'CHN_' || customerid AS customer_id,
       CASE WHEN NOT isnan(total) THEN total::VARCHAR END::DECIMAL(18, 4) AS total,
       NULL::DECIMAL(18, 4) AS freight
FROM music_invoice LEFT JOIN parsed ON raw = invoicedate
UNION ALL
SELECT 'NWD', orderid, day, 'NWD_' || customerid, NULL,
       CASE WHEN NOT isnan(freight) THEN freight::VARCHAR END::DECIMAL(18, 4)
FROM goods_orders LEFT JOIN parsed ON raw = orderdate
