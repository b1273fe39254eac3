SELECT amount, count(*) AS line_count, count(*) / (SELECT count(*) FROM lines_d) AS share
FROM lines_d GROUP BY amount
