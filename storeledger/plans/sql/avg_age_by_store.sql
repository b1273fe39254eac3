-- The order-weighted mean age, rounded half away from zero from exact integer sums.
SELECT CAST(CAST(sign(sa.age_total) * ((abs(sa.age_total) * 20000 + sa.n) // (2 * sa.n)) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(7, 4)) AS avg_age,
       s.name
FROM store_ages sa JOIN stores s ON sa.store = s.storeid
ORDER BY avg_age, s.storeid
