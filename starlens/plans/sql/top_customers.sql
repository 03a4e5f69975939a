WITH dated AS (
    SELECT order_number, customer_key, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
j AS (
    SELECT c.customer_number, coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS customer_name,
           c.country, d.sales_amount, d.order_number
    FROM dated d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key)
SELECT customer_number, customer_name, country,
       CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total_sales,
       count(DISTINCT order_number)::BIGINT AS total_orders
FROM j GROUP BY customer_number, customer_name, country
ORDER BY total_sales DESC NULLS LAST, customer_number NULLS FIRST, customer_name NULLS FIRST, country NULLS FIRST
LIMIT {n}
