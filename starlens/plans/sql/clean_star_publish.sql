WITH c AS (SELECT customer_key, customer_id, nullif(trim(customer_number, ' '), '') AS customer_number, nullif(trim(first_name, ' '), '') AS first_name, nullif(trim(last_name, ' '), '') AS last_name, nullif(trim(country, ' '), '') AS country, nullif(trim(marital_status, ' '), '') AS marital_status, nullif(trim(gender, ' '), '') AS gender, birthdate, create_date FROM dim_customers),
spelling AS (
    SELECT lower(country) AS folded, country AS usual,
           row_number() OVER (PARTITION BY lower(country) ORDER BY count(*) DESC, country) AS place
    FROM c WHERE country IS NOT NULL GROUP BY country),
uniform AS (
    SELECT c.* REPLACE (s.usual AS country)
    FROM c LEFT JOIN spelling s ON lower(c.country) = s.folded AND s.place = 1),
customers AS (
    SELECT * FROM uniform WHERE customer_key IS NOT NULL QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY create_date DESC NULLS LAST, customer_key NULLS FIRST, customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST, create_date NULLS FIRST) = 1),
p AS (SELECT product_key, product_id, nullif(trim(product_number, ' '), '') AS product_number, nullif(trim(product_name, ' '), '') AS product_name, nullif(trim(category_id, ' '), '') AS category_id, nullif(trim(category, ' '), '') AS category, nullif(trim(subcategory, ' '), '') AS subcategory, nullif(trim(maintenance, ' '), '') AS maintenance, cost, nullif(trim(product_line, ' '), '') AS product_line, start_date FROM dim_products WHERE product_key IS NOT NULL),
products AS (
    SELECT * FROM p QUALIFY row_number() OVER (
        PARTITION BY product_key ORDER BY start_date DESC NULLS LAST, cost DESC NULLS LAST, product_key NULLS FIRST, product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST, product_line NULLS FIRST, start_date NULLS FIRST) = 1),
lines AS (
    SELECT DISTINCT upper(nullif(trim(order_number, ' '), '')) AS order_number, product_key, customer_key, order_date, ship_date, due_date,
           sales_amount, quantity, price, loaded_at AT TIME ZONE 'UTC' AS loaded_at
    FROM fact_sales)
SELECT l.*, customer_number, first_name, last_name, country, gender, birthdate, product_name, category, subcategory, cost
FROM lines l LEFT JOIN customers USING (customer_key) LEFT JOIN products USING (product_key)
