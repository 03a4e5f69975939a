WITH d AS (
    SELECT last_day(order_date) AS month_end, last_day(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)) AS known_month_end,
           order_number, CAST(sales_amount AS DECIMAL(18,2)) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL),
months AS (SELECT month_end, known_month_end, count(*) AS added_lines, sum(sales) AS added FROM d GROUP BY 1, 2),
known AS (
    SELECT m.month_end, m.known_month_end, any_value(m.added_lines) AS added_lines, any_value(m.added) AS added,
           CAST(sum(d.sales) * 100 AS HUGEINT) AS cents, count(DISTINCT d.order_number) AS known_orders
    FROM months m JOIN d ON d.month_end = m.month_end AND d.known_month_end <= m.known_month_end GROUP BY 1, 2),
whole AS (SELECT month_end, CAST(sum(sales) * 100 AS HUGEINT) AS total FROM d GROUP BY 1)
SELECT month_end, known_month_end, added_lines, CAST(added AS DECIMAL(18,2)) AS added_sales,
       CAST(CAST(cents AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS known_sales, known_orders,
       CASE WHEN total <> 0 AND cents IS NOT NULL THEN
         CAST(CAST(sign(cents) * sign(total) * ((2 * abs(cents * 10000) + abs(total)) // (2 * abs(total))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS pct_of_latest
FROM known JOIN whole USING (month_end) ORDER BY month_end, known_month_end
