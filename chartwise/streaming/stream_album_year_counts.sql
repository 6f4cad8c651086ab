-- Final running counts equal the album rows per year.
SELECT year, count(*) AS rows FROM albums GROUP BY year
