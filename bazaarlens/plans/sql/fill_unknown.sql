SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       regexp_replace(coalesce(COLUMNS(['customer_city', 'customer_state']), ''), '^ *$', 'Unknown')
FROM shop_customers
