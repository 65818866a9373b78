WITH h AS (
  SELECT source_line, CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS fips, year,
    CASE WHEN isnan(median_rent) THEN NULL ELSE median_rent END AS median_rent,
    CASE WHEN isnan(cost_burden_share) THEN NULL ELSE cost_burden_share END AS cost_burden_share, note
  FROM ext_housing WHERE fips IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY fips, year ORDER BY source_line) AS rn,
             count(*) OVER (PARTITION BY fips, year) AS rows FROM h)
SELECT fips, year, source_line, median_rent, cost_burden_share, note, rows FROM r WHERE rn = 1
