SELECT 'shop_records' AS table_name, (SELECT count(*) FROM shop_records) AS rows_in,
       (SELECT count(*) FROM shop) AS rows_out
UNION ALL SELECT 'article_records', (SELECT count(*) FROM article_records), (SELECT count(*) FROM art)
UNION ALL SELECT 'shopper_records', (SELECT count(*) FROM shopper_records), (SELECT count(*) FROM shopper)
UNION ALL SELECT 'purchases', (SELECT count(*) FROM purchases), (SELECT count(*) FROM orders_d)
UNION ALL SELECT 'purchase_lines', (SELECT count(*) FROM purchase_lines), (SELECT count(*) FROM lines_d)
