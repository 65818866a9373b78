WITH d AS (SELECT DISTINCT * FROM area_households WHERE year IS NOT NULL),
t AS (SELECT geo_id2, year, loaded_at, max(households) AS h, count(*) AS n
      FROM d GROUP BY geo_id2, year, loaded_at),
k AS (SELECT geo_id2, year, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
             sum(n) AS versions, count(*) AS times
      FROM t GROUP BY geo_id2, year)
SELECT k.geo_id2, k.year, k.first_loaded_at, k.last_loaded_at,
  f.h AS households_first, l.h AS households_last, l.h - f.h AS households_change,
  k.versions::BIGINT AS versions
FROM k
JOIN t f ON f.geo_id2 = k.geo_id2 AND f.year = k.year AND f.loaded_at = k.first_loaded_at
JOIN t l ON l.geo_id2 = k.geo_id2 AND l.year = k.year AND l.loaded_at = k.last_loaded_at
WHERE k.times >= 2
