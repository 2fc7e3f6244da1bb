SELECT column_name, row_count, row_count - value_count AS null_count
FROM (
    SELECT count(*) AS row_count, count(COLUMNS(*))
    FROM (FROM review_summary JOIN model_features USING (order_id))
) UNPIVOT (value_count FOR column_name IN (COLUMNS(* EXCLUDE (row_count))))
