WITH dated AS (
    SELECT product_key, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL)
SELECT p.category, p.subcategory, CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales
FROM dated d LEFT JOIN dim_products p ON d.product_key = p.product_key
GROUP BY p.category, p.subcategory
ORDER BY total_sales DESC NULLS LAST, p.category NULLS FIRST, p.subcategory NULLS FIRST
