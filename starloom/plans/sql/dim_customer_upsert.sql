-- Without the surrogate keys, whose order is open.
WITH latest AS (
    SELECT * FROM music_invoice JOIN parsed ON raw = invoicedate
    WHERE customerid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY moment DESC, invoiceid DESC) = 1
)
SELECT 'CHN_' || customerid AS customer_id,
       coalesce(billingaddress, c.address) AS address,
       coalesce(billingcity, c.city) AS city,
       coalesce(billingcountry, c.country) AS country,
       CASE WHEN c.customerid IS NULL THEN 'inserted'
            WHEN coalesce(billingaddress, c.address) IS DISTINCT FROM c.address
              OR coalesce(billingcity, c.city) IS DISTINCT FROM c.city
              OR coalesce(billingcountry, c.country) IS DISTINCT FROM c.country THEN 'updated'
            ELSE 'unchanged' END AS action
FROM music_customer c FULL JOIN latest USING (customerid)
