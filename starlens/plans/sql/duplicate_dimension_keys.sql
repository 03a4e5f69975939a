WITH c AS (
    SELECT 'dim_customers' AS dimension, customer_key AS key, count(*)::BIGINT AS row_count,
           count(DISTINCT (customer_key, customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate, create_date))::BIGINT AS distinct_versions
    FROM dim_customers WHERE customer_key IS NOT NULL GROUP BY customer_key HAVING count(*) > 1),
p AS (
    SELECT 'dim_products' AS dimension, product_key AS key, count(*)::BIGINT AS row_count,
           count(DISTINCT (product_key, product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost, product_line, start_date))::BIGINT AS distinct_versions
    FROM dim_products WHERE product_key IS NOT NULL GROUP BY product_key HAVING count(*) > 1)
SELECT * FROM c UNION ALL SELECT * FROM p ORDER BY dimension, key
