WITH d AS (
    SELECT last_day(order_date) AS month_end, customer_key, product_key, order_number,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales, CAST(quantity AS DECIMAL(18,2)) AS units
    FROM fact_sales WHERE order_date IS NOT NULL),
g AS (
    SELECT grouping(month_end) = 0 AS by_month, false AS by_country, false AS by_category, month_end,
           NULL::VARCHAR AS country, NULL::VARCHAR AS category, sum(sales) AS s, sum(units) AS u,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT d.customer_key) AS customers
    FROM d
    GROUP BY GROUPING SETS ((month_end), ())
    UNION ALL
    SELECT grouping(month_end) = 0 AS by_month, false AS by_country, true AS by_category, month_end,
           NULL::VARCHAR AS country, category, sum(sales) AS s, sum(units) AS u,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT d.customer_key) AS customers
    FROM d LEFT JOIN dim_products p ON d.product_key = p.product_key
    GROUP BY GROUPING SETS ((month_end, category), (category))
    UNION ALL
    SELECT grouping(month_end) = 0 AS by_month, true AS by_country, false AS by_category, month_end,
           country, NULL::VARCHAR AS category, sum(sales) AS s, sum(units) AS u,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT d.customer_key) AS customers
    FROM d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key
    GROUP BY GROUPING SETS ((month_end, country), (country))
    UNION ALL
    SELECT grouping(month_end) = 0 AS by_month, true AS by_country, true AS by_category, month_end,
           country, category, sum(sales) AS s, sum(units) AS u,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT d.customer_key) AS customers
    FROM d LEFT JOIN dim_customers c ON d.customer_key = c.customer_key LEFT JOIN dim_products p ON d.product_key = p.product_key
    GROUP BY GROUPING SETS ((month_end, country, category), (country, category))),
t AS (SELECT * EXCLUDE (s, u), CAST(s AS DECIMAL(18,2)) AS total_sales, CAST(u AS DECIMAL(18,2)) AS total_quantity FROM g)
SELECT by_month, by_country, by_category, month_end, country, category, total_sales, total_quantity, total_orders, customers,
       CASE WHEN total_orders > 0 AND total_sales IS NOT NULL THEN
         CAST(CAST(sign(CAST(total_sales * 100 AS HUGEINT)) * ((2 * abs(CAST(total_sales * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_order_value
FROM t WHERE total_orders > 0 OR EXISTS (SELECT 1 FROM d)
