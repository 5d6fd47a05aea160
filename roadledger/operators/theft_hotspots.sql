-- Per place and year: reports, found, found percent, mean damage, share of the year's reports.
WITH p AS (
  SELECT place, CAST(year(stolen_on) AS INTEGER) AS year, count(*) AS reports,
         count(*) FILTER (WHERE status = 'found') AS found, CAST(avg(damage) AS DOUBLE) AS avg_damage
  FROM thefts GROUP BY 1, 2
), y AS (SELECT CAST(year(stolen_on) AS INTEGER) AS year, count(*) AS n FROM thefts GROUP BY 1)
SELECT p.place, p.year, p.reports, p.found, CAST(p.found AS DOUBLE) * 100.0 / p.reports AS found_percent,
       p.avg_damage, CAST(p.reports AS DOUBLE) * 100.0 / y.n AS share_of_year
FROM p JOIN y ON p.year = y.year
