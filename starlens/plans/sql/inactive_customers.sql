SELECT customer_key, customer_number, first_name, last_name, country, create_date
FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.order_date IS NOT NULL AND f.customer_key = c.customer_key)
