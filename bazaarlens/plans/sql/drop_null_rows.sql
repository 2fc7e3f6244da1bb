SELECT *
FROM products
WHERE COLUMNS('_(category_name|g|cm)$') IS NOT NULL
