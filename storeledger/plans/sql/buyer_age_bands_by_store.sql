SELECT s.storeid, s.name, CAST(floor(c.age / 10.0) * 10 AS INTEGER) AS age_from,
       count(*) AS order_count, count(*) / sum(count(*)) OVER (PARTITION BY s.storeid) AS share
FROM orders_d o JOIN stores s ON o.store = s.storeid JOIN customers c ON o.customer = c.customerid
GROUP BY s.storeid, s.name, CAST(floor(c.age / 10.0) * 10 AS INTEGER)
