SELECT rtrim(upper(name)) AS name_key, count(*) AS store_count,
       list(storeid ORDER BY storeid) AS storeids
FROM stores GROUP BY 1 HAVING count(*) >= 2
