SELECT orderid, store, customer FROM orders_d
WHERE orderid NOT IN (SELECT orderid FROM purchase_lines)
