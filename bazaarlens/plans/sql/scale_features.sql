WITH cells AS (
    SELECT order_id, feature, value,
           stddev_samp(value) FILTER (split = 'train') OVER (PARTITION BY feature) AS deviation,
           CASE WHEN deviation > 0 THEN value / deviation ELSE value * 0 END AS scaled
    FROM reviewed_facts UNPIVOT INCLUDE NULLS (
        value FOR feature IN (item_count, price_total, freight_value_total, payment_value_total))
)
SELECT order_id,
       max(scaled) FILTER (feature = 'item_count') AS item_count_scaled,
       max(scaled) FILTER (feature = 'price_total') AS price_total_scaled,
       max(scaled) FILTER (feature = 'freight_value_total') AS freight_value_total_scaled,
       max(scaled) FILTER (feature = 'payment_value_total') AS payment_value_total_scaled
FROM cells
GROUP BY order_id
