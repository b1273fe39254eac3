SELECT 'shop_records' AS table_name, rec_no AS key_value, count(*) AS row_count
FROM shop_records WHERE rec_no IS NOT NULL GROUP BY rec_no HAVING count(*) > 1
UNION ALL SELECT 'shopper_records', rec_no, count(*)
FROM shopper_records WHERE rec_no IS NOT NULL GROUP BY rec_no HAVING count(*) > 1
UNION ALL SELECT 'article_records', rec_no, count(*)
FROM article_records WHERE rec_no IS NOT NULL GROUP BY rec_no HAVING count(*) > 1
UNION ALL SELECT 'purchases', orderid, count(*)
FROM purchases WHERE orderid IS NOT NULL GROUP BY orderid HAVING count(*) > 1
UNION ALL SELECT 'purchase_lines', lineid, count(*)
FROM purchase_lines WHERE lineid IS NOT NULL GROUP BY lineid HAVING count(*) > 1
