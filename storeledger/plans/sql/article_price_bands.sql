SELECT a.price, a.article_count, coalesce(b.line_count, 0) AS line_count,
       coalesce(b.units, 0) AS units
FROM (SELECT price, count(*) AS article_count FROM articles GROUP BY price) a
LEFT JOIN (SELECT price, count(*) AS line_count, coalesce(sum(amount), 0) AS units
           FROM details GROUP BY price) b ON a.price = b.price
