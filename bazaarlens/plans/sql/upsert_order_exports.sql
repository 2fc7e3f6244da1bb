WITH winners AS (
    SELECT record['order_id'] AS order_id,
           record['customer_id'],
           record['order_status'],
           record['order_purchase_timestamp'],
           record['order_approved_at'],
           record['order_delivered_carrier_date'],
           record['order_delivered_customer_date'],
           record['order_estimated_delivery_date'],
           file_id
    FROM csv_records
    WHERE table_name = 'shop_orders' AND order_id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
)
SELECT *, NULL::BIGINT AS source_file_id
FROM shop_orders
ANTI JOIN winners USING (order_id)
UNION ALL
SELECT * FROM winners
