WITH dated AS (
    SELECT order_number, customer_key,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(quantity AS DECIMAL(18,2)) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT c.country,
       CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
       CAST(sum(d.quantity) AS DECIMAL(18,2)) AS total_units,
       count(DISTINCT d.order_number)::BIGINT AS total_orders
FROM dated d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key
GROUP BY c.country
ORDER BY total_sales DESC NULLS LAST, c.country NULLS FIRST
