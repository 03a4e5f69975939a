WITH cm AS (
    SELECT customer_key, last_day(order_date) AS month_end, sum(CAST(sales_amount AS DECIMAL(18,2))) AS sales
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_key, min(month_end) AS first_month FROM cm GROUP BY 1),
s AS (SELECT first_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.first_month AS cohort_month, date_diff('month', f.first_month, cm.month_end)::BIGINT AS months_since,
       s.cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS active_customers,
       CAST(sum(cm.sales) AS DECIMAL(18,2)) AS total_sales
FROM cm JOIN f USING (customer_key) JOIN s ON s.first_month = f.first_month
GROUP BY 1, 2, 3 ORDER BY 1, 2
