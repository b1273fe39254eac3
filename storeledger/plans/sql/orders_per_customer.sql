SELECT c.customerid, c.firstname, c.lastname, count(*) AS order_count
FROM orders_d o JOIN customers c ON o.customer = c.customerid
GROUP BY c.customerid, c.firstname, c.lastname
