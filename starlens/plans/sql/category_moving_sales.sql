WITH d AS (
    SELECT product_key, last_day(order_date) AS month_end, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
m AS (
    SELECT p.category, d.month_end, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
           year(d.month_end) * 12 + month(d.month_end) AS mi
    FROM d LEFT JOIN dim_products p ON d.product_key = p.product_key GROUP BY 1, 2),
w AS (
    SELECT category, month_end, total_sales,
           CAST(sum(coalesce(total_sales, 0)) OVER (PARTITION BY category ORDER BY mi RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS c3
    FROM m)
SELECT category, month_end, total_sales,
       CAST(CAST(sign(c3) * ((2 * abs(c3) + 3) // 6) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS moving_avg_3m
FROM w ORDER BY category NULLS FIRST, month_end
