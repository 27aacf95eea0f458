SELECT document_id AS invoiceid, datekey, customer_id, employee_id
FROM all_headers h
LEFT JOIN all_customers ON customer_id = buyer
LEFT JOIN all_employees ON employee_id = rep
WHERE h.sourcesystemkey = 'CHN'
