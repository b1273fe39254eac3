SELECT o.orderid, o.store, s.name AS store_name
FROM orders_d o LEFT JOIN stores s ON o.store = s.storeid
WHERE o.customer = 1
