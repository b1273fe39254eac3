SELECT s.storeid, s.name, s.address,
       coalesce((SELECT count(o.customer) FROM orders_d o WHERE o.store = s.storeid), 0) AS order_count,
       CAST(CAST(sign(sa.age_total) * ((abs(sa.age_total) * 20000 + sa.n) // (2 * sa.n)) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(7, 4)) AS avg_age
FROM stores s LEFT JOIN store_ages sa ON sa.store = s.storeid
