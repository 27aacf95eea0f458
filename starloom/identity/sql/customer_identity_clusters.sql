WITH RECURSIVE contacts AS (
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM all_customers
    WHERE length(contact) >= 7 AND trim(contact, '0') <> ''
    UNION ALL
    SELECT customer_id, lower(trim(email, ' ')) FROM all_customers WHERE email LIKE '%@%'
),
reachable AS (
    SELECT customer_id, customer_id AS other FROM all_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
