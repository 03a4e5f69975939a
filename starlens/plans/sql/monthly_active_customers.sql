SELECT last_day(order_date) AS month_end, count(DISTINCT customer_key)::BIGINT AS active_customers,
       count(DISTINCT product_key)::BIGINT AS active_products
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
