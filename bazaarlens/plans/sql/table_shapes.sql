SELECT table_name, rows_before AS row_count, column_count
FROM table_sizes
