SELECT name, price, amount FROM details WHERE orderid = 1
ORDER BY rtrim(upper(name)), ordersarticlesid
