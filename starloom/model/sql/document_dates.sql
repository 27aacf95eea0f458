SELECT sourcesystemkey, document_id, date, datekey, year(date)::INT AS year,
       quarter(date)::INT AS quarter, month(date)::INT AS month, weekofyear(date)::INT AS week,
       day(date)::INT AS day, isodow(date)::INT AS dayofweek
FROM all_headers
