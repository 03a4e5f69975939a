SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount, quantity, price,
       loaded_at, count(*)::BIGINT AS copies
FROM fact_sales
GROUP BY order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount, quantity, price, loaded_at
HAVING count(*) > 1
