SELECT table_name, column_count, rows_before, rows_after
FROM table_sizes
