SELECT (floor(km / 100) * 100)::INTEGER AS distance_from_km,
       count(*) AS item_count,
       avg(km) AS avg_distance_km,
       avg(freight_cents) / 100 AS avg_freight_value,
       avg(days) AS avg_delivery_days
FROM (
    SELECT freight_cents, days,
           2 * 6371 * asin(sqrt(sin((b.lat - a.lat) / 2) ** 2
                                + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2)) AS km
    FROM item_cents
    JOIN timed_orders USING (order_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN shop_customers USING (customer_id)
    LEFT JOIN zip_places a ON a.zip = seller_zip_code_prefix
    LEFT JOIN zip_places b ON b.zip = customer_zip_code_prefix
    WHERE order_status = 'delivered'
)
GROUP BY distance_from_km
ORDER BY distance_from_km NULLS FIRST
