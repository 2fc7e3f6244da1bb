-- The items with their products, categories and sellers.
SELECT *, product_length_cm::DOUBLE * product_height_cm * product_width_cm AS product_volume_cm3
FROM item_cents
LEFT JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
LEFT JOIN sellers USING (seller_id)
