SELECT s.storeid, s.name, count(*) AS buyer_count,
       CAST(CAST(sign(sum(c.age)) * ((abs(sum(c.age)) * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(18, 0)) * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(7, 4)) AS avg_age
FROM (SELECT DISTINCT store, customer FROM orders_d) p
JOIN customers c ON p.customer = c.customerid
JOIN stores s ON p.store = s.storeid
GROUP BY s.storeid, s.name
