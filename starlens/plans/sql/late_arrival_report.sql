WITH d AS (
    SELECT order_date, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(timezone('UTC', loaded_at) AS DATE) - order_date AS delay_days
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT last_day(order_date) AS month_end, count(*)::BIGINT AS line_count,
       count(CASE WHEN delay_days > {late_days} THEN 1 END)::BIGINT AS late_lines,
       CAST(sum(CASE WHEN delay_days > {late_days} THEN sales_amount END) AS DECIMAL(18,2)) AS late_sales,
       max(delay_days)::INTEGER AS max_delay_days
FROM d GROUP BY 1 ORDER BY 1
