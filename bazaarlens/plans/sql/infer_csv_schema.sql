SELECT table_name, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(TRY_CAST(whole AS INT)) = count(value) THEN 'int'
            WHEN count(TRY_CAST(whole AS BIGINT)) = count(value) THEN 'bigint'
            WHEN bool_and(is_number) THEN 'double'
            WHEN count(try_strptime(clock, '%Y-%m-%d %H:%M:%S')) = count(value) THEN 'timestamp'
            ELSE 'string' END AS inferred_type,
       count(value) AS value_count
FROM (
    SELECT table_name, column_name,
           CASE WHEN record_no > 1 THEN text END AS value,
           regexp_extract(value, '^[+-]?\d+$') AS whole,
           regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS is_number,
           regexp_extract(value, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$') AS clock
    FROM csv_cells
)
GROUP BY table_name, column_name
