SELECT rtrim(upper(name)) AS name_key, count(*) AS article_count,
       list(articleid ORDER BY articleid) AS articleids,
       list(price ORDER BY articleid) AS prices
FROM articles GROUP BY 1 HAVING count(*) >= 2
