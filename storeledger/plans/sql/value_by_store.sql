SELECT s.storeid, s.name, count(*) AS order_count, sum(c.units) AS units,
       sum(c.cart_value) AS cart_value
FROM (SELECT orderid, store, coalesce(sum(amount), 0) AS units,
             coalesce(sum(CAST(price AS BIGINT) * amount), 0) AS cart_value
      FROM details GROUP BY orderid, store) c
JOIN stores s ON c.store = s.storeid
GROUP BY s.storeid, s.name
