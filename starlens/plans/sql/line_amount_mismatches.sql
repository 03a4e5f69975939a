WITH l AS (
    SELECT order_number, customer_key, product_key, order_date, quantity, price,
           CAST(CAST(quantity AS DECIMAL(10,0)) * price AS DECIMAL(18,2)) AS expected_amount,
           CAST(sales_amount AS DECIMAL(18,2)) AS actual_amount
    FROM fact_sales
    WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL)
SELECT *, CAST(actual_amount - expected_amount AS DECIMAL(18,2)) AS difference
FROM l WHERE expected_amount <> actual_amount
