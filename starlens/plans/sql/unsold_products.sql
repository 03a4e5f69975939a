SELECT product_key, product_name, category, subcategory, cost, start_date
FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.order_date IS NOT NULL AND f.product_key = p.product_key)
