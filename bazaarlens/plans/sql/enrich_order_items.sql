SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
       product_category_name, product_category_name_english,
       product_photos_qty::DOUBLE AS product_photos_qty,
       product_weight_g::DOUBLE AS product_weight_g,
       product_volume_cm3, seller_state
FROM enriched_items
