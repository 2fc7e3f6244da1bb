SELECT year, quarter,
       year || '-Q' || quarter AS period,
       total / 100 AS revenue,
       total / 1e8 AS revenue_millions
FROM quarter_totals
ORDER BY year NULLS FIRST, quarter
