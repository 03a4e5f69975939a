WITH dated AS (
    SELECT product_key,
           CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount,
           CAST(quantity AS DECIMAL(18,2)) AS quantity
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT p.product_name, p.category,
       CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales,
       CAST(sum(d.quantity) AS DECIMAL(18,2)) AS total_units
FROM dated d LEFT JOIN dim_products p ON d.product_key = p.product_key
GROUP BY p.product_name, p.category
ORDER BY total_sales DESC NULLS LAST, p.product_name NULLS FIRST, p.category NULLS FIRST
LIMIT {n}
