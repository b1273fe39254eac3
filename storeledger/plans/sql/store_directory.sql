SELECT name, address FROM stores ORDER BY rtrim(upper(name)), storeid
