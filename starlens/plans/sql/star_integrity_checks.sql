WITH pk AS (SELECT DISTINCT product_key FROM dim_products WHERE product_key IS NOT NULL),
ck AS (SELECT DISTINCT customer_key FROM dim_customers WHERE customer_key IS NOT NULL),
f AS (
    SELECT count(*) FILTER (WHERE order_date IS NULL) AS undated_lines,
           count(*) FILTER (WHERE product_key IS NULL) AS null_product_key_lines,
           count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key_lines,
           count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN (SELECT product_key FROM pk)) AS orphan_product_lines,
           count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN (SELECT customer_key FROM ck)) AS orphan_customer_lines,
           count(*) FILTER (WHERE quantity = 0) AS zero_quantity_lines,
           count(*) FILTER (WHERE sales_amount IS NULL) AS null_sales_amount_lines
    FROM fact_sales),
r AS (SELECT coalesce(sum(n - 1), 0) AS repeated_fact_lines FROM (SELECT count(*) AS n FROM fact_sales GROUP BY order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount, quantity, price, loaded_at)),
rp AS (SELECT coalesce(sum(n - 1), 0) AS repeated_product_keys FROM (SELECT count(*) AS n FROM dim_products GROUP BY product_key)),
rc AS (SELECT coalesce(sum(n - 1), 0) AS repeated_customer_keys FROM (SELECT count(*) AS n FROM dim_customers GROUP BY customer_key))
SELECT check_name, failing_rows::BIGINT AS failing_rows FROM (
    UNPIVOT (SELECT * FROM f, r, rp, rc) ON COLUMNS(*) INTO NAME check_name VALUE failing_rows)
ORDER BY check_name
