WITH d AS (
    SELECT customer_key, order_number, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
g AS (
    SELECT c.country, c.customer_key, c.customer_number, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
           count(DISTINCT d.order_number)::BIGINT AS total_orders
    FROM d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key GROUP BY 1, 2, 3),
r AS (
    SELECT *, row_number() OVER (PARTITION BY country ORDER BY total_sales DESC NULLS LAST,
                                 customer_key NULLS FIRST, customer_number NULLS FIRST) AS country_rank
    FROM g)
SELECT country, country_rank::BIGINT AS country_rank, customer_key, customer_number, total_sales, total_orders
FROM r WHERE country_rank <= {n} ORDER BY country NULLS FIRST, country_rank
