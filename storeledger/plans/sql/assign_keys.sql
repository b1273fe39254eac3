SELECT 'shop_records' AS table_name, rec_no, row_number() OVER (ORDER BY rec_no) AS row_key
FROM (SELECT DISTINCT rec_no FROM shop)
UNION ALL SELECT 'shopper_records', rec_no, row_number() OVER (ORDER BY rec_no)
FROM (SELECT DISTINCT rec_no FROM shopper)
UNION ALL SELECT 'article_records', rec_no, row_number() OVER (ORDER BY rec_no)
FROM (SELECT DISTINCT rec_no FROM art)
