SELECT c.customerid, c.firstname, c.lastname
FROM orders_d o JOIN customers c ON o.customer = c.customerid
WHERE o.orderid = 1
