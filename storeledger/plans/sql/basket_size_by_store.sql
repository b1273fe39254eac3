SELECT s.storeid, s.name, count(*) AS order_count, sum(p.n) AS line_count,
       CAST(CAST(sign(sum(p.n)) * ((abs(sum(p.n)) * 20000 + count(*)) // (2 * count(*))) AS DECIMAL(18, 0))
            * CAST(0.0001 AS DECIMAL(5, 4)) AS DECIMAL(22, 4)) AS mean_lines,
       max(p.n) AS max_lines
FROM (SELECT o.orderid, o.store,
             (SELECT count(*) FROM lines_d l WHERE l.orderid = o.orderid) AS n
      FROM orders_d o) p
JOIN stores s ON p.store = s.storeid
GROUP BY s.storeid, s.name
