SELECT nullif(product_id, '') AS product_id,
       nullif(product_category_name, '') AS product_category_name,
       nullif(product_category_name_english, '') AS product_category_name_english,
       revenue
FROM products
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN (SELECT product_id, sum(cents) / 100 AS revenue FROM item_cents GROUP BY ALL)
    USING (product_id)
