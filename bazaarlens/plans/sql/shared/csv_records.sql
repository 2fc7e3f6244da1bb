-- Every CSV record as a map from header name to text.
SELECT table_name, file_id, landed_at, record_no,
       map_from_entries(list((column_name, text))) AS record
FROM csv_cells
WHERE record_no > 1
GROUP BY ALL
