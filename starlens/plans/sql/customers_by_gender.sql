SELECT gender, count(*)::BIGINT AS customer_count
FROM dim_customers GROUP BY gender
ORDER BY customer_count DESC, gender NULLS FIRST
