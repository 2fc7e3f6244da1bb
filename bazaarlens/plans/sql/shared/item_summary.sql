-- The items of each order.
SELECT order_id,
       count(*) AS item_count,
       count(DISTINCT product_id) AS distinct_product_count,
       count(DISTINCT seller_id) AS distinct_seller_count,
       sum(cents) / 100 AS price_total,
       avg(cents) / 100 AS price_avg,
       sum(freight_cents) / 100 AS freight_value_total,
       avg(freight_cents) / 100 AS freight_value_avg,
       avg(product_name_lenght) AS product_name_lenght_avg,
       avg(product_description_lenght) AS product_description_lenght_avg,
       avg(product_photos_qty) AS product_photos_qty_avg,
       avg(product_weight_g) AS product_weight_g_avg,
       avg(product_volume_cm3) AS product_volume_cm3_avg,
       first(product_category_name_english ORDER BY order_item_id)
           FILTER (product_category_name_english IS NOT NULL) AS product_category_name_english,
       first(seller_state ORDER BY order_item_id) FILTER (seller_state IS NOT NULL) AS seller_state,
       CASE WHEN price_total > 0 THEN freight_value_total / price_total END AS freight_ratio
FROM enriched_items
GROUP BY order_id
