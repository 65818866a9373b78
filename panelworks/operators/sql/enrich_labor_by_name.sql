WITH c AS ({{clean_panel}}),
p AS (SELECT fips, year, state,
        regexp_replace(replace(lower(county), ' county', ''), '^[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+|[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+$', '', 'g') AS county_name_norm
      FROM c),
l AS (SELECT *, regexp_replace(replace(lower(county), ' county', ''), '^[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+|[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+$', '', 'g') AS cnn
      FROM ext_labor),
d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cnn, state, year ORDER BY source_line) AS rn FROM l)
      WHERE rn = 1)
SELECT p.fips, p.year, p.county_name_norm, p.state,
  d.source_line AS ext_county_labor_force_snapshot__source_line,
  d.county AS ext_county_labor_force_snapshot__county,
  CASE WHEN isnan(d.unemployment_rate) THEN NULL ELSE d.unemployment_rate END
    AS ext_county_labor_force_snapshot__unemployment_rate,
  d.labor_force AS ext_county_labor_force_snapshot__labor_force
FROM p LEFT JOIN d ON p.county_name_norm = d.cnn AND p.state = d.state AND p.year = d.year
