WITH dated AS (
    SELECT order_number, order_date,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(quantity AS DECIMAL(18,2)) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL),
m AS (
    SELECT last_day(order_date) AS month_end,
           CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total_sales,
           CAST(sum(quantity) AS DECIMAL(18,2)) AS total_quantity,
           count(DISTINCT order_number)::BIGINT AS total_orders
    FROM dated GROUP BY 1)
SELECT month_end, total_sales, total_quantity, total_orders,
       CASE WHEN total_orders > 0 AND total_sales IS NOT NULL THEN
         CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
       END AS avg_order_value
FROM m ORDER BY month_end
