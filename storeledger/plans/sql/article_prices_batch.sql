SELECT articleid, name, price FROM articles
WHERE articleid IN (SELECT article FROM purchase_lines WHERE article IS NOT NULL)
