WITH d AS (
    SELECT customer_key, product_key, order_number, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
g AS (
    SELECT c.country, p.category, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
           count(DISTINCT d.order_number)::BIGINT AS total_orders
    FROM d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key
           LEFT JOIN dim_products p ON d.product_key = p.product_key
    GROUP BY 1, 2),
t AS (SELECT *, CAST(CAST(sum(total_sales) OVER (PARTITION BY country) AS DECIMAL(18,2)) * 100 AS HUGEINT) AS tc,
             CAST(total_sales * 100 AS HUGEINT) AS pc FROM g)
SELECT country, category, total_sales, total_orders,
       CASE WHEN tc <> 0 AND pc IS NOT NULL THEN
         CAST(CAST(sign(pc) * sign(tc) * ((2 * abs(pc * 10000) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS pct_of_country
FROM t ORDER BY country NULLS FIRST, total_sales DESC NULLS LAST, category NULLS FIRST
