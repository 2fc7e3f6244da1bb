-- The reviewed orders with their side of the split.
SELECT *,
       CASE WHEN ('0x' || md5('42:' || order_id)[:8])::BIGINT % 100 < 80
            THEN 'train' ELSE 'test' END AS split
FROM timed_orders
JOIN review_summary USING (order_id)
