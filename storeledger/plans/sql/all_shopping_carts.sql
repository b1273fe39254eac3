SELECT orderid, ordersarticlesid, name, price, amount,
       CAST(row_number() OVER (PARTITION BY orderid ORDER BY rtrim(upper(name)), ordersarticlesid)
            AS INTEGER) AS position
FROM details
