SELECT raw_name AS table_name, count(record) AS row_count
FROM extract_columns LEFT JOIN extract_rows USING (table_name)
WHERE ordinal_position = 1 AND raw_name LIKE '%\_raw\_%' ESCAPE '\'
GROUP BY raw_name
