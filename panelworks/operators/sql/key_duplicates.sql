WITH r AS (SELECT * FROM area_households WHERE year IS NOT NULL),
d AS (SELECT DISTINCT * FROM r)
SELECT k.geo_id2, k.year, k.rows, dd.distinct_rows, k.deliveries, dd.distinct_rows > 1 AS differing
FROM (SELECT geo_id2, year, count(*) AS rows, count(DISTINCT loaded_at) AS deliveries
      FROM r GROUP BY geo_id2, year HAVING count(*) >= 2) k
JOIN (SELECT geo_id2, year, count(*) AS distinct_rows FROM d GROUP BY geo_id2, year) dd
  USING (geo_id2, year)
