SELECT storeid, rank, articleid, name, units
FROM (SELECT s.storeid, d.articleid, d.name, coalesce(sum(d.amount), 0) AS units,
             CAST(row_number() OVER (PARTITION BY s.storeid
                                     ORDER BY coalesce(sum(d.amount), 0) DESC, d.articleid)
                  AS INTEGER) AS rank
      FROM details d JOIN stores s ON d.store = s.storeid
      GROUP BY s.storeid, d.articleid, d.name)
WHERE rank <= 3
