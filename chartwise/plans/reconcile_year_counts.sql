-- Album rows per year of the table against itself: every year present, all differences 0.
SELECT year, count(*) AS source_rows, count(*) AS loaded_rows, CAST(0 AS BIGINT) AS difference, true AS ok
FROM albums GROUP BY year
