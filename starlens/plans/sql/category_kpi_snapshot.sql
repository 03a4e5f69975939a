WITH d AS (
    SELECT customer_key, product_key, order_number, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(quantity AS DECIMAL(18,2)) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL),
g AS (
    SELECT p.category, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
           CAST(sum(d.quantity) AS DECIMAL(18,2)) AS total_quantity,
           count(DISTINCT d.order_number)::BIGINT AS total_orders,
           count(DISTINCT d.customer_key)::BIGINT AS customers, count(DISTINCT d.product_key)::BIGINT AS products
    FROM d LEFT JOIN dim_products p ON d.product_key = p.product_key GROUP BY 1)
SELECT *, CASE WHEN total_orders > 0 AND total_sales IS NOT NULL THEN
         CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value
FROM g ORDER BY total_sales DESC NULLS LAST, category NULLS FIRST
