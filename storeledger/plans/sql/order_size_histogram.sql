SELECT line_count, count(*) AS order_count
FROM (SELECT o.orderid, (SELECT count(*) FROM lines_d l WHERE l.orderid = o.orderid) AS line_count
      FROM orders_d o)
GROUP BY line_count
