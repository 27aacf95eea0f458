SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT CASE WHEN data_type = 'DOUBLE' AND cell = '-0.0' THEN '0.0' ELSE cell END)
           AS distinct_count,
       CASE data_type WHEN 'VARCHAR' THEN count(*) FILTER (trim(cell, ' ') = '') END AS blank_count,
       CASE data_type WHEN 'VARCHAR' THEN max(length(cell)) WHEN 'BLOB' THEN max(length(cell)) // 2
       END::INT AS max_length
FROM extract_cells
GROUP BY table_name, column_name, data_type
