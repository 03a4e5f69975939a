WITH o AS (
    SELECT order_number, count(*) AS line_count, sum(CAST(sales_amount AS DECIMAL(18,2))) AS order_sales
    FROM fact_sales WHERE order_date IS NOT NULL AND order_number IS NOT NULL GROUP BY order_number),
g AS (
    SELECT line_count::BIGINT AS line_count, count(*)::BIGINT AS orders,
           CAST(sum(order_sales) AS DECIMAL(18,2)) AS total_sales
    FROM o GROUP BY line_count)
SELECT line_count, orders, total_sales,
       CASE WHEN total_sales IS NOT NULL THEN
         CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) + orders) // (2 * orders)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value
FROM g ORDER BY line_count
