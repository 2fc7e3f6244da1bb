SELECT *
FROM category_shares
ORDER BY revenue DESC NULLS LAST, product_category_name_english NULLS FIRST
