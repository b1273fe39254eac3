SELECT table_name, 'not_null' AS rule, column_name, count(*) AS violations
FROM (SELECT 'purchases' AS table_name, 'store' AS column_name FROM orders_d WHERE store IS NULL
      UNION ALL SELECT 'purchases', 'customer' FROM orders_d WHERE customer IS NULL
      UNION ALL SELECT 'purchases', 'orderid' FROM orders_d WHERE orderid IS NULL
      UNION ALL SELECT 'purchase_lines', 'lineid' FROM lines_d WHERE lineid IS NULL
      UNION ALL SELECT 'purchase_lines', 'orderid' FROM lines_d WHERE orderid IS NULL
      UNION ALL SELECT 'purchase_lines', 'article' FROM lines_d WHERE article IS NULL
      UNION ALL SELECT 'purchase_lines', 'amount' FROM lines_d WHERE amount IS NULL)
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'primary_key', column_name, count(*)
FROM (SELECT 'shop_records' AS table_name, 'rec_no' AS column_name FROM shop_records
        WHERE rec_no IS NOT NULL GROUP BY rec_no HAVING count(*) > 1
      UNION ALL SELECT 'shopper_records', 'rec_no' FROM shopper_records
        WHERE rec_no IS NOT NULL GROUP BY rec_no HAVING count(*) > 1
      UNION ALL SELECT 'article_records', 'rec_no' FROM article_records
        WHERE rec_no IS NOT NULL GROUP BY rec_no HAVING count(*) > 1
      UNION ALL SELECT 'purchases', 'orderid' FROM purchases
        WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1
      UNION ALL SELECT 'purchase_lines', 'lineid' FROM purchase_lines
        WHERE lineid IS NOT NULL GROUP BY lineid HAVING count(*) > 1)
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'foreign_key', column_name, count(*)
FROM (SELECT 'purchases' AS table_name, 'store' AS column_name FROM orders_d
        WHERE store IS NOT NULL AND store NOT IN (SELECT rec_no FROM shop_records)
      UNION ALL SELECT 'purchases', 'customer' FROM orders_d
        WHERE customer IS NOT NULL AND customer NOT IN (SELECT rec_no FROM shopper_records)
      UNION ALL SELECT 'purchase_lines', 'orderid' FROM lines_d
        WHERE orderid IS NOT NULL AND orderid NOT IN (SELECT orderid FROM purchases)
      UNION ALL SELECT 'purchase_lines', 'article' FROM lines_d
        WHERE article IS NOT NULL AND article NOT IN (SELECT rec_no FROM article_records))
GROUP BY table_name, column_name
UNION ALL
SELECT table_name, 'domain', column_name, count(*)
FROM (SELECT 'shop_records' AS table_name, unnest(list_filter(
               [CASE WHEN NOT name_ok THEN 'name' END,
                CASE WHEN NOT street_address_ok THEN 'street_address' END],
               lambda x: x IS NOT NULL)) AS column_name FROM shop_checks
      UNION ALL SELECT 'shopper_records', unnest(list_filter(
               [CASE WHEN NOT first_name_ok THEN 'first_name' END,
                CASE WHEN NOT last_name_ok THEN 'last_name' END,
                CASE WHEN NOT gender_ok THEN 'gender' END,
                CASE WHEN NOT age_ok THEN 'age' END], lambda x: x IS NOT NULL)) FROM shopper_checks
      UNION ALL SELECT 'article_records', unnest(list_filter(
               [CASE WHEN NOT name_ok THEN 'name' END,
                CASE WHEN NOT price_ok THEN 'price' END], lambda x: x IS NOT NULL)) FROM art_checks)
GROUP BY table_name, column_name
