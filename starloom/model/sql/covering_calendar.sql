WITH days AS (
    SELECT unnest(generate_series(least(min(date), DATE '2000-01-01'),
                                  greatest(max(date), DATE '2030-12-31'),
                                  INTERVAL 1 DAY))::DATE AS date
    FROM all_headers
)
SELECT strftime(date, '%Y%m%d')::INT AS datekey, date, year(date)::INT AS year,
       quarter(date)::INT AS quarter, month(date)::INT AS month, weekofyear(date)::INT AS week,
       day(date)::INT AS day, isodow(date)::INT AS dayofweek, count(document_id) AS header_rows
FROM days LEFT JOIN all_headers USING (date)
GROUP BY date
