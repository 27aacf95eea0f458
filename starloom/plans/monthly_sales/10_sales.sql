-- One row per sale of either shop, at gross value.
CREATE TABLE sales AS
SELECT 'CHN' AS sourcesystemkey,
       invoice.invoicedate AS sold_at,
       invoice.entrytime,
       line.quantity * CAST(line.unitprice AS DECIMAL(18, 4)) AS amount
FROM cnk_raw_invoiceline AS line
JOIN cnk_raw_invoice AS invoice USING (invoiceid)
UNION ALL
SELECT 'NWD',
       orders.orderdate,
       orders.entrytime,
       line.quantity * CAST(line.unitprice AS DECIMAL(18, 4))
FROM nw_raw_order_details AS line
JOIN nw_raw_orders AS orders USING (orderid);
