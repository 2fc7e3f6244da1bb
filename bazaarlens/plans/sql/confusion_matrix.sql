SELECT label, prediction, count(*) AS order_count
FROM test_orders
GROUP BY ALL
ORDER BY label, prediction
