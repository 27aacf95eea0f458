SELECT raw_name AS table_name, column_name, is_timestamp, count(*) AS row_count,
       count(*) - count(landed_cell) AS null_count, min(moment) AS earliest, max(moment) AS latest
FROM extract_cells
GROUP BY raw_name, column_name, is_timestamp
