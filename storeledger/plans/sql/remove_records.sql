, gone AS (
  SELECT orderid FROM orders_d
  WHERE orderid = 2 OR (store = 1 AND 1 IN (SELECT storeid FROM stores)))
SELECT 'stores' AS table_name, count(*) FILTER (storeid = 1) AS rows_deleted, 0 AS rows_changed,
       count(*) FILTER (storeid <> 1) AS rows_left FROM stores
UNION ALL
SELECT 'customers', count(*) FILTER (customerid = 1), 0, count(*) FILTER (customerid <> 1) FROM customers
UNION ALL
SELECT 'articles', count(*) FILTER (articleid = 1), 0, count(*) FILTER (articleid <> 1) FROM articles
UNION ALL
SELECT 'orders', count(*) FILTER (orderid IN (FROM gone)),
       count(*) FILTER (orderid NOT IN (FROM gone) AND customer = 1 AND 1 IN (SELECT customerid FROM customers)),
       count(*) FILTER (orderid NOT IN (FROM gone)) FROM orders_d
UNION ALL
SELECT 'order_lines', count(*) FILTER (dead), 0, count(*) FILTER (NOT dead)
FROM (SELECT orderid IN (FROM gone)
             OR coalesce(article = 1, false) AND 1 IN (SELECT articleid FROM articles) AS dead FROM lines_d)
