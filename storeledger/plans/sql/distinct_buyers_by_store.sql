SELECT s.storeid, s.name, count(DISTINCT o.customer) AS buyer_count
FROM orders_d o JOIN stores s ON o.store = s.storeid
GROUP BY s.storeid, s.name
