SELECT replace(raw_name, '_raw_', '_') AS table_name,
       count(*) FILTER (ordinal_position = 1) AS row_count,
       count(DISTINCT column_name)::INT AS column_count,
       (count(DISTINCT column_name) FILTER (is_timestamp))::INT AS timestamp_columns,
       count(*) FILTER (is_timestamp AND moment IS NULL) AS null_timestamps
FROM extract_cells c
WHERE c.table_name IN ('goods_orders', 'goods_order_details', 'goods_products', 'goods_customers',
                       'music_invoice', 'music_track', 'music_customer')
GROUP BY raw_name
