SELECT count(*)::BIGINT AS row_count_fact_sales,
       count(DISTINCT order_number)::BIGINT AS order_count,
       count(DISTINCT customer_key)::BIGINT AS transacting_customers,
       count(DISTINCT product_key)::BIGINT AS transacting_products,
       min(order_date) AS first_order_date,
       max(order_date) AS last_order_date
FROM fact_sales
WHERE order_date IS NOT NULL
