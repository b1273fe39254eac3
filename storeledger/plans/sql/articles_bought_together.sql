SELECT articleid, rank, companionid, order_count,
       order_count / (SELECT count(DISTINCT d.orderid) FROM details d WHERE d.articleid = p.articleid) AS share
FROM (SELECT a.articleid, b.articleid AS companionid, count(DISTINCT a.orderid) AS order_count,
             row_number() OVER (PARTITION BY a.articleid
                                ORDER BY count(DISTINCT a.orderid) DESC, b.articleid) AS rank
      FROM details a JOIN details b ON a.orderid = b.orderid AND a.articleid <> b.articleid
      GROUP BY a.articleid, b.articleid) p
WHERE rank <= 10
