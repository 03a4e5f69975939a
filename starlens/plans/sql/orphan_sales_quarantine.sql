WITH pk AS (SELECT DISTINCT product_key FROM dim_products WHERE product_key IS NOT NULL),
ck AS (SELECT DISTINCT customer_key FROM dim_customers WHERE customer_key IS NOT NULL),
f AS (
    SELECT order_number, product_key, customer_key, order_date, sales_amount, quantity, price, loaded_at,
           product_key IS NULL OR product_key NOT IN (SELECT product_key FROM pk) AS orphan_product,
           customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM ck) AS orphan_customer
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT * FROM f WHERE orphan_product OR orphan_customer
