SELECT count(o.customer) AS customer_count, s.name
FROM orders_d o JOIN stores s ON o.store = s.storeid
GROUP BY s.storeid, s.name
ORDER BY customer_count, s.storeid
