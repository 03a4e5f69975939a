WITH cm AS (
    SELECT customer_key, last_day(order_date) AS month_end, sum(CAST(sales_amount AS DECIMAL(18,2))) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_key, min(month_end) AS first_month FROM cm GROUP BY 1)
SELECT cm.month_end, count(*)::BIGINT AS new_customers, CAST(sum(sales) AS DECIMAL(18,2)) AS first_month_sales
FROM cm JOIN f USING (customer_key) WHERE cm.month_end = f.first_month
GROUP BY cm.month_end ORDER BY cm.month_end
