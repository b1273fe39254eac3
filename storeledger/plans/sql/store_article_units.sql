SELECT s.storeid, d.articleid, count(*) AS line_count, coalesce(sum(d.amount), 0) AS units,
       coalesce(sum(CAST(d.price AS BIGINT) * d.amount), 0) AS cart_value
FROM details d JOIN stores s ON d.store = s.storeid
GROUP BY s.storeid, d.articleid
