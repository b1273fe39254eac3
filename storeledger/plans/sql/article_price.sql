SELECT name, price FROM articles WHERE articleid = 1
