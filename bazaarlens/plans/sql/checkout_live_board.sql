SELECT time_bucket(INTERVAL 10 SECOND, order_purchase_timestamp::TIMESTAMP) + INTERVAL 10 SECOND
           AS Thoi_Gian_Dat_Hang,
       list(order_id ORDER BY order_id) AS Ma_Don_Hang,
       product_category_name AS San_Pham,
       customer_city AS Thanh_Pho,
       payment_type AS Phuong_Thuc_Thanh_Toan,
       count(*) AS So_Luong,
       sum(round(payment_value * 100)) / 100 AS Tong_Doanh_Thu
FROM checkout_events
GROUP BY ALL
