SELECT CASE table_name WHEN 'shop_records' THEN 'stores' WHEN 'shopper_records' THEN 'customers'
                       WHEN 'article_records' THEN 'articles' WHEN 'purchases' THEN 'orders'
                       ELSE 'order_lines' END AS table_name,
       count(*) FILTER (WHERE len(reasons) = 0) AS rows_written,
       count(*) FILTER (WHERE len(reasons) > 0) AS rows_quarantined
FROM all_reasons GROUP BY all_reasons.table_name
