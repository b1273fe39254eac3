SELECT orderid, article, count(*) AS line_count, coalesce(sum(amount), 0) AS units
FROM details GROUP BY orderid, article HAVING count(*) >= 2
