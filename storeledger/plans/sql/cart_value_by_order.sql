SELECT orderid, count(*) AS line_count, coalesce(sum(amount), 0) AS units,
       coalesce(sum(CAST(price AS BIGINT) * amount), 0) AS cart_value
FROM details GROUP BY orderid
