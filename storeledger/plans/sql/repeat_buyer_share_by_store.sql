SELECT s.storeid, s.name, count(*) AS buyer_count,
       count(*) FILTER (WHERE p.n >= 2) AS repeat_buyers,
       count(*) FILTER (WHERE p.n >= 2) / count(*) AS repeat_share
FROM (SELECT store, customer, count(*) AS n FROM orders_d
      WHERE customer IS NOT NULL GROUP BY store, customer) p
JOIN stores s ON p.store = s.storeid
GROUP BY s.storeid, s.name
