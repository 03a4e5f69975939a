WITH report AS (SELECT * FROM product_report),
s AS (SELECT category, product_segment, count(*)::BIGINT AS products, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales
      FROM report GROUP BY 1, 2),
t AS (SELECT *, CAST(CAST(sum(total_sales) OVER (PARTITION BY category) AS DECIMAL(18,2)) * 100 AS HUGEINT) AS tc,
             CAST(total_sales * 100 AS HUGEINT) AS pc FROM s)
SELECT category, product_segment, products, total_sales,
       CASE WHEN tc <> 0 AND pc IS NOT NULL THEN
         CAST(CAST(sign(pc) * sign(tc) * ((2 * abs(pc * 10000) + abs(tc)) // (2 * abs(tc))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(6,2)) END AS pct_of_category
FROM t ORDER BY category NULLS FIRST, product_segment
