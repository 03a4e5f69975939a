WITH dated AS (
    SELECT order_number, customer_key, product_key,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(quantity AS DECIMAL(18,2)) AS quantity,
           CAST(price AS DECIMAL(18,2)) AS price
    FROM fact_sales WHERE order_date IS NOT NULL),
p AS (
    SELECT CAST(sum(price) * 100 AS HUGEINT) AS n, count(price) AS d
    FROM dated WHERE price <> 0),
agg AS (
    SELECT CAST(sum(sales_amount) AS DECIMAL(18,2)) AS total_sales,
           CAST(sum(quantity) AS DECIMAL(18,2)) AS total_quantity,
           CAST(count(DISTINCT order_number) AS DECIMAL(18,2)) AS total_orders,
           CAST(count(DISTINCT customer_key) AS DECIMAL(18,2)) AS customers,
           CAST(count(DISTINCT product_key) AS DECIMAL(18,2)) AS products
    FROM dated)
SELECT * FROM (
    SELECT 'Average Selling Price' AS measure_name,
           CASE WHEN p.d > 0 THEN CAST(CAST(sign(p.n) * ((2 * abs(p.n) + p.d) // (2 * p.d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS measure_value
    FROM p
    UNION ALL SELECT 'Total Orders', total_orders FROM agg
    UNION ALL SELECT 'Total Quantity', total_quantity FROM agg
    UNION ALL SELECT 'Total Sales', total_sales FROM agg
    UNION ALL SELECT 'Transacting Customers', customers FROM agg
    UNION ALL SELECT 'Transacting Products', products FROM agg)
ORDER BY measure_name
