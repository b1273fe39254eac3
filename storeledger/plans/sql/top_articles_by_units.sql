SELECT CAST(row_number() OVER (ORDER BY units DESC, articleid) AS INTEGER) AS rank,
       articleid, name, units
FROM (SELECT articleid, name, coalesce(sum(amount), 0) AS units
      FROM details GROUP BY articleid, name)
ORDER BY units DESC, articleid
LIMIT 10
