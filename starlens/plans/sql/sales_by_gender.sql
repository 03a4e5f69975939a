WITH d AS (
    SELECT customer_key, order_number, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT c.gender, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
       count(DISTINCT d.order_number)::BIGINT AS total_orders, count(DISTINCT d.customer_key)::BIGINT AS customers
FROM d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key
GROUP BY 1 ORDER BY total_sales DESC NULLS LAST, c.gender NULLS FIRST
