-- Without customerkey, whose order is open.
SELECT customer_id, left(company, 255) AS company, left(address, 255) AS address,
       left(city, 100) AS city, left(state, 100) AS state, left(postalcode, 50) AS postalcode,
       left(country, 100) AS country, left(phone, 100) AS phone, left(email, 255) AS email,
       left(fax, 100) AS fax
FROM all_customers
