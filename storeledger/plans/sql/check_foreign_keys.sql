SELECT 'purchases' AS child_table, 'store' AS fk_column, orderid AS row_id, store AS missing_id
FROM orders_d WHERE store IS NOT NULL AND store NOT IN (SELECT rec_no FROM shop_records)
UNION ALL
SELECT 'purchases', 'customer', orderid, customer
FROM orders_d WHERE customer IS NOT NULL AND customer NOT IN (SELECT rec_no FROM shopper_records)
UNION ALL
SELECT 'purchase_lines', 'orderid', lineid, orderid
FROM lines_d WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM purchases)
UNION ALL
SELECT 'purchase_lines', 'article', lineid, article
FROM lines_d WHERE article IS NOT NULL AND article NOT IN (SELECT rec_no FROM article_records)
