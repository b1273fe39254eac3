SELECT 'purchases' AS table_name, col AS column_name, orderid AS row_id
FROM (SELECT orderid, 'orderid' AS col FROM orders_d WHERE orderid IS NULL
      UNION ALL SELECT orderid, 'store' FROM orders_d WHERE store IS NULL
      UNION ALL SELECT orderid, 'customer' FROM orders_d WHERE customer IS NULL)
UNION ALL
SELECT 'purchase_lines', col, lineid
FROM (SELECT lineid, 'lineid' AS col FROM lines_d WHERE lineid IS NULL
      UNION ALL SELECT lineid, 'orderid' FROM lines_d WHERE orderid IS NULL
      UNION ALL SELECT lineid, 'article' FROM lines_d WHERE article IS NULL
      UNION ALL SELECT lineid, 'amount' FROM lines_d WHERE amount IS NULL)
