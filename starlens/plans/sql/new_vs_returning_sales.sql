WITH cm AS (
    SELECT customer_key, last_day(order_date) AS month_end, sum(CAST(sales_amount AS DECIMAL(18,2))) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_key, min(month_end) AS first_month FROM cm GROUP BY 1)
SELECT cm.month_end,
       count(CASE WHEN cm.month_end = f.first_month THEN 1 END)::BIGINT AS new_customers,
       count(CASE WHEN cm.month_end > f.first_month THEN 1 END)::BIGINT AS returning_customers,
       CAST(sum(CASE WHEN cm.month_end = f.first_month THEN sales END) AS DECIMAL(18,2)) AS new_sales,
       CAST(sum(CASE WHEN cm.month_end > f.first_month THEN sales END) AS DECIMAL(18,2)) AS returning_sales
FROM cm JOIN f USING (customer_key) GROUP BY cm.month_end ORDER BY cm.month_end
