-- Each known customer's revenue in each year of the calendar.
CREATE TABLE customer_years AS
WITH yearly AS (
    SELECT customerkey, year, sum(totalamount) AS amount
    FROM factsales JOIN dimdate USING (datekey)
    GROUP BY customerkey, year
)
SELECT customer_id, year, CAST(coalesce(amount, 0) AS DECIMAL(38, 4)) AS amount
FROM yearly JOIN dimcustomer USING (customerkey);
