WITH yearly AS (
    SELECT customer_id, calendar_year AS year,
           coalesce(sum(totalamount), 0)::DECIMAL(38, 4) AS amount
    FROM sales
    WHERE customer_id IS NOT NULL AND calendar_year IS NOT NULL
    GROUP BY ALL
),
contacts AS (
    SELECT 'CHN_' || customerid AS customer_id, lastname AS contact FROM music_customer
    UNION ALL
    SELECT 'NWD_' || customerid, contactname FROM goods_customers
)
SELECT this.customer_id, this.year, contact, this.amount, earlier.amount AS previous_amount
FROM yearly this
JOIN contacts ON contacts.customer_id = this.customer_id
LEFT JOIN yearly earlier ON earlier.customer_id = this.customer_id AND earlier.year = this.year - 1
