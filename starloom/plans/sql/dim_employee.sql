-- Without employeekey, whose order is open.
SELECT employee_id, left(firstname, 255) AS firstname, left(lastname, 255) AS lastname,
       left(title, 255) AS title, moment AS hiredate, left(country, 100) AS country
FROM all_employees LEFT JOIN parsed ON raw = hiredate
