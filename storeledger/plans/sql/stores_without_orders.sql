SELECT storeid, name, address FROM stores
WHERE storeid NOT IN (SELECT store FROM purchases WHERE store IS NOT NULL)
