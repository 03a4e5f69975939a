WITH dated AS (
    SELECT order_date, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount, CAST(price AS DECIMAL(18,2)) AS price
    FROM fact_sales WHERE order_date IS NOT NULL),
m AS (
    SELECT last_day(order_date) AS month_end,
           CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total_sales,
           CAST(sum(CASE WHEN price <> 0 THEN price END) * 100 AS HUGEINT) AS pc,
           count(CASE WHEN price <> 0 THEN price END) AS pn
    FROM dated GROUP BY 1),
a AS (
    SELECT month_end, total_sales,
           CASE WHEN pn > 0 THEN CAST(CAST(sign(pc) * ((2 * abs(pc) + pn) // (2 * pn)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_price
    FROM m),
w AS (
    SELECT month_end, total_sales,
           CAST(sum(total_sales) OVER (ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS running_total_sales,
           CAST(sum(total_sales) OVER (PARTITION BY year(month_end) ORDER BY month_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(18,2)) AS year_running_total_sales,
           avg_price,
           CAST(sum(avg_price) OVER (ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) * 100 AS HUGEINT) AS mc,
           count(avg_price) OVER (ORDER BY month_end ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mn
    FROM a)
SELECT month_end, total_sales, running_total_sales, year_running_total_sales, avg_price,
       CASE WHEN mn > 0 THEN CAST(CAST(sign(mc) * ((2 * abs(mc) + mn) // (2 * mn)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS moving_avg_price
FROM w ORDER BY month_end
