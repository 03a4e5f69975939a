WITH a AS (
    SELECT customer_key, birthdate,
           (year(DATE '{as_of}') - year(birthdate)
            - CASE WHEN birthdate + to_years(year(DATE '{as_of}') - year(birthdate)) > DATE '{as_of}' THEN 1 ELSE 0 END)::BIGINT AS age
    FROM dim_customers)
SELECT customer_key, birthdate, age,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' WHEN age < 60 THEN '50-59' ELSE '60+' END AS age_group
FROM a
