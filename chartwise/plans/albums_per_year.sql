-- Album rows per year, share and rank.
WITH y AS (SELECT year, count(*) AS rows FROM albums GROUP BY year)
SELECT year, rows, rows / (SELECT count(*) FROM albums) AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, year ASC NULLS LAST) AS INTEGER) AS rank
FROM y
