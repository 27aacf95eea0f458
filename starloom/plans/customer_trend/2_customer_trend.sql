-- Each of a customer's years beside the year before it, with the person to call about it.
CREATE TABLE customer_trend AS
SELECT customer_id, year, contact, amount,
       max(amount) OVER (
           PARTITION BY customer_id ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
       ) AS previous_amount
FROM customer_years LEFT JOIN contacts USING (customer_id);
