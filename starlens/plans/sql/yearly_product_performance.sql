WITH d AS (
    SELECT product_key, year(order_date) AS order_year, CAST(sales_amount AS DECIMAL(18,2)) AS sales_amount
    FROM fact_sales WHERE order_date IS NOT NULL),
y AS (
    SELECT d.order_year::INTEGER AS order_year, p.product_key, p.product_name,
           CAST(sum(d.sales_amount) AS DECIMAL(18,2)) AS total_sales
    FROM d LEFT JOIN dim_products p ON d.product_key = p.product_key GROUP BY 1, 2, 3),
w AS (
    SELECT *, CAST(sum(total_sales) OVER (PARTITION BY product_key, product_name) * 100 AS HUGEINT) AS sc,
           count(total_sales) OVER (PARTITION BY product_key, product_name) AS n,
           sum(total_sales) OVER (PARTITION BY product_key, product_name ORDER BY order_year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS prev
    FROM y),
a AS (
    SELECT order_year, product_key, product_name, total_sales,
           CASE WHEN n > 0 THEN CAST(CAST(sign(sc) * ((2 * abs(sc) + n) // (2 * n)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS avg_yearly_sales,
           CAST(prev AS DECIMAL(18,2)) AS prev_year_sales
    FROM w)
SELECT order_year, product_key, product_name, total_sales, avg_yearly_sales,
       CAST(total_sales - avg_yearly_sales AS DECIMAL(18,2)) AS diff_from_avg, prev_year_sales,
       CAST(total_sales - prev_year_sales AS DECIMAL(18,2)) AS yoy_change
FROM a ORDER BY product_key NULLS FIRST, product_name NULLS FIRST, order_year
