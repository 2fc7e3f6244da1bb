SELECT label,
       CASE label WHEN 1 THEN 'satisfied' ELSE 'not satisfied' END AS label_name,
       count(*) AS order_count,
       round(10000 * count(*) / sum(count(*)) OVER ()) / 100 AS percentage
FROM labelled_orders
GROUP BY label
ORDER BY label
