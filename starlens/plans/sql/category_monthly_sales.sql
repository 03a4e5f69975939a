WITH d AS (
    SELECT product_key, order_number, last_day(order_date) AS month_end,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount, CAST(quantity AS DECIMAL(18,2)) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT d.month_end, p.category, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
       CAST(sum(d.quantity) AS DECIMAL(18,2)) AS total_quantity, count(DISTINCT d.order_number)::BIGINT AS total_orders
FROM d LEFT JOIN dim_products p ON d.product_key = p.product_key
GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST
