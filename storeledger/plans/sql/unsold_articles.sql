SELECT articleid, name, price FROM articles
WHERE articleid NOT IN (SELECT articleid FROM details)
