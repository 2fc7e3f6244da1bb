WITH seller_reviews AS (
    SELECT sum(cents) AS total,
           count(DISTINCT review_id) >= 10
               AND round(100 * sum(review_score) / count(review_score)) < 400 AS poorly_rated
    FROM (SELECT seller_id, order_id, sum(cents) AS cents FROM item_cents GROUP BY ALL)
    JOIN typed_reviews USING (order_id)
    GROUP BY seller_id
), deliveries AS (
    SELECT * FROM timed_orders WHERE order_status = 'delivered'
), totals (report, row_count, cents) AS (
    SELECT 'monthly_revenue_growth', count(DISTINCT [month]), sum(cents)
    FROM timed_orders JOIN payment_cents USING (order_id)
    UNION ALL
    SELECT 'category_revenue_share', count(*), sum(round(revenue * 100)) FROM category_shares
    UNION ALL
    SELECT 'top_sellers_by_state', count(*), sum(total)
    FROM (
        SELECT sum(cents) AS total
        FROM item_cents JOIN sellers USING (seller_id)
        GROUP BY seller_state, seller_id
        QUALIFY row_number() OVER (PARTITION BY seller_state ORDER BY total DESC NULLS LAST) <= 3
    )
    UNION ALL
    SELECT 'above_average_customers', count(*), sum(total)
    FROM (FROM person_totals QUALIFY total * count(total) OVER () > sum(total) OVER ())
    UNION ALL
    SELECT 'customer_segments', count(*), sum(total) FROM person_totals
    UNION ALL
    SELECT 'quarterly_revenue_growth', count(*), sum(total) FROM quarter_totals
    UNION ALL
    SELECT 'late_delivery_by_state', count(DISTINCT [customer_state]), 100 * sum(late)
    FROM deliveries JOIN shop_customers USING (customer_id)
    WHERE late IS NOT NULL
    UNION ALL
    SELECT 'review_by_delivery_speed', count(DISTINCT [days > 5, days > 10]), 100 * count(*)
    FROM deliveries JOIN order_reviews USING (order_id)
    WHERE days IS NOT NULL
    UNION ALL
    SELECT 'high_revenue_low_rating_sellers', count(*), sum(total)
    FROM (FROM seller_reviews QUALIFY total * count(total) OVER () > sum(total) OVER ())
    WHERE poorly_rated
    UNION ALL
    SELECT 'product_monthly_growth', count(*), sum(round(revenue * 100)) FROM product_months
)
SELECT report, row_count, coalesce(cents, 0) / 100 AS control_total
FROM totals
