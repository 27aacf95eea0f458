-- The star has no personal names, so they come from the raw layer.
CREATE TEMP VIEW contacts AS
SELECT 'CHN_' || customerid AS customer_id, lastname AS contact FROM cnk_raw_customer
UNION ALL
SELECT 'NWD_' || customerid, contactname FROM nw_raw_customers;
