WITH c AS ({{clean_panel}}),
h AS (
  SELECT source_line, CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS fips, year,
    CASE WHEN isnan(median_rent) THEN NULL ELSE median_rent END AS median_rent,
    CASE WHEN isnan(cost_burden_share) THEN NULL ELSE cost_burden_share END AS cost_burden_share, note
  FROM ext_housing WHERE fips IS NOT NULL),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fips, year ORDER BY source_line) AS rn FROM h)
      WHERE rn = 1)
SELECT c.fips, c.year, c.households,
  d.source_line AS ext_housing_cost_burden_by_area__source_line,
  d.median_rent AS ext_housing_cost_burden_by_area__median_rent,
  d.cost_burden_share AS ext_housing_cost_burden_by_area__cost_burden_share,
  d.note AS ext_housing_cost_burden_by_area__note
FROM c LEFT JOIN d ON c.fips = d.fips AND c.year = d.year
