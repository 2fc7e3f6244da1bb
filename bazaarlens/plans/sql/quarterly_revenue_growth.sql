SELECT year, quarter,
       total / 100 AS revenue,
       previous / 100 AS previous_revenue,
       (total - previous) / 100 AS growth,
       round(10000 * (total - previous) / nullif(previous, 0)) / 100 AS growth_rate_percent
FROM (
    SELECT *, lag(total) OVER (ORDER BY year NULLS FIRST, quarter) AS previous
    FROM quarter_totals
)
ORDER BY year NULLS FIRST, quarter
