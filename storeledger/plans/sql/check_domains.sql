SELECT 'shop_records' AS table_name, rec_no, 'name' AS column_name, name AS raw_value
FROM shop_checks WHERE NOT name_ok
UNION ALL SELECT 'shop_records', rec_no, 'street_address', street_address
FROM shop_checks WHERE NOT street_address_ok
UNION ALL SELECT 'shopper_records', rec_no, 'first_name', first_name
FROM shopper_checks WHERE NOT first_name_ok
UNION ALL SELECT 'shopper_records', rec_no, 'last_name', last_name
FROM shopper_checks WHERE NOT last_name_ok
UNION ALL SELECT 'shopper_records', rec_no, 'gender', gender
FROM shopper_checks WHERE NOT gender_ok
UNION ALL SELECT 'shopper_records', rec_no, 'age', age
FROM shopper_checks WHERE NOT age_ok
UNION ALL SELECT 'article_records', rec_no, 'name', name
FROM art_checks WHERE NOT name_ok
UNION ALL SELECT 'article_records', rec_no, 'price', price
FROM art_checks WHERE NOT price_ok
