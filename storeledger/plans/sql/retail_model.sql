-- The retail model in plain SQL over the raw tables: distinct rows, the
-- three loaders' acceptance rules, and the order_details view.
WITH
shop AS (SELECT DISTINCT * FROM shop_records),
shopper AS (SELECT DISTINCT * FROM shopper_records),
art AS (SELECT DISTINCT * FROM article_records),
orders_d AS (SELECT DISTINCT * FROM purchases),
lines_d AS (SELECT DISTINCT * FROM purchase_lines),
shop_checks AS (
  SELECT *,
         name IS NOT NULL AND length(rtrim(name)) <= 250 AS name_ok,
         street_address IS NOT NULL AND length(rtrim(street_address)) <= 250 AS street_address_ok
  FROM shop),
shopper_checks AS (
  SELECT *,
         first_name IS NOT NULL AND length(rtrim(first_name)) <= 50 AS first_name_ok,
         last_name IS NOT NULL AND length(rtrim(last_name)) <= 50 AS last_name_ok,
         gender IS NOT NULL AND length(rtrim(gender)) <= 1 AS gender_ok,
         coalesce(regexp_full_match(trim(age), '-?[0-9]+')
                  AND TRY_CAST(trim(age) AS HUGEINT) BETWEEN -128 AND 127, false) AS age_ok
  FROM shopper),
art_checks AS (
  SELECT *,
         name IS NOT NULL AND length(rtrim(name)) <= 100 AS name_ok,
         coalesce(regexp_full_match(trim(price), '-?[0-9]+(\.[0-9]+)?')
                  AND round(TRY_CAST(trim(price) AS DECIMAL(38, 10))) BETWEEN -128 AND 127,
                  false) AS price_ok
  FROM art),
stores AS (
  SELECT rec_no AS storeid, name, street_address AS address
  FROM shop_checks WHERE name_ok AND street_address_ok),
customers AS (
  SELECT rec_no AS customerid, first_name AS firstname, last_name AS lastname, gender,
         CAST(CAST(trim(age) AS HUGEINT) AS TINYINT) AS age
  FROM shopper_checks WHERE first_name_ok AND last_name_ok AND gender_ok AND age_ok),
articles AS (
  SELECT rec_no AS articleid, name,
         CAST(round(CAST(trim(price) AS DECIMAL(38, 10))) AS TINYINT) AS price
  FROM art_checks WHERE name_ok AND price_ok),
details AS (
  SELECT o.orderid, o.store, o.customer, l.lineid AS ordersarticlesid, l.orderid AS "order",
         l.article, l.amount, a.articleid, a.name, a.price
  FROM orders_d o JOIN lines_d l ON o.orderid = l.orderid
  JOIN articles a ON l.article = a.articleid),
store_ages AS (
  SELECT o.store, sum(c.age) AS age_total, count(*) AS n
  FROM orders_d o JOIN customers c ON o.customer = c.customerid
  GROUP BY o.store),
order_reasons AS (
  SELECT o.*, list_sort(list_filter([
           CASE WHEN o.store IS NULL THEN 'null:store' END,
           CASE WHEN o.store IS NOT NULL AND o.store NOT IN (SELECT storeid FROM stores)
                THEN 'missing:store' END,
           CASE WHEN o.customer IS NULL THEN 'null:customer' END,
           CASE WHEN o.customer IS NOT NULL AND o.customer NOT IN (SELECT customerid FROM customers)
                THEN 'missing:customer' END], lambda x: x IS NOT NULL)) AS reasons
  FROM orders_d o),
written_orders AS (SELECT orderid, store, customer FROM order_reasons WHERE len(reasons) = 0),
line_reasons AS (
  SELECT l.*, list_sort(list_filter([
           CASE WHEN l.article IS NULL THEN 'null:article' END,
           CASE WHEN l.amount IS NULL THEN 'null:amount' END,
           CASE WHEN l.orderid IS NULL OR l.orderid NOT IN (SELECT orderid FROM written_orders)
                THEN 'missing:order' END,
           CASE WHEN l.article IS NOT NULL AND l.article NOT IN (SELECT articleid FROM articles)
                THEN 'missing:article' END], lambda x: x IS NOT NULL)) AS reasons
  FROM lines_d l),
feed_reasons AS (
  SELECT 'shop_records' AS table_name, rec_no AS row_id, list_sort(list_filter([
           CASE WHEN NOT name_ok THEN 'domain:name' END,
           CASE WHEN NOT street_address_ok THEN 'domain:street_address' END],
           lambda x: x IS NOT NULL)) AS reasons
  FROM shop_checks
  UNION ALL
  SELECT 'shopper_records', rec_no, list_sort(list_filter([
           CASE WHEN NOT first_name_ok THEN 'domain:first_name' END,
           CASE WHEN NOT last_name_ok THEN 'domain:last_name' END,
           CASE WHEN NOT gender_ok THEN 'domain:gender' END,
           CASE WHEN NOT age_ok THEN 'domain:age' END], lambda x: x IS NOT NULL))
  FROM shopper_checks
  UNION ALL
  SELECT 'article_records', rec_no, list_sort(list_filter([
           CASE WHEN NOT name_ok THEN 'domain:name' END,
           CASE WHEN NOT price_ok THEN 'domain:price' END], lambda x: x IS NOT NULL))
  FROM art_checks),
all_reasons AS (
  SELECT table_name, row_id, reasons FROM feed_reasons
  UNION ALL SELECT 'purchases', orderid, reasons FROM order_reasons
  UNION ALL SELECT 'purchase_lines', lineid, reasons FROM line_reasons)
