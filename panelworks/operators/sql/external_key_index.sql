SELECT 'ext_housing' AS source, source_line,
  CASE WHEN length(fips) < 5 THEN lpad(fips, 5, '0') ELSE fips END AS fips, year::INTEGER AS year,
  NULL::VARCHAR AS county_name_norm, NULL::VARCHAR AS state
FROM ext_housing
UNION ALL
SELECT 'ext_transit', source_line, printf('%05d', "FIPS_Code"), "Year"::INTEGER, NULL, NULL FROM ext_transit
UNION ALL
SELECT 'ext_labor', source_line, NULL, year::INTEGER,
  regexp_replace(replace(lower(county), ' county', ''), '^[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+|[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+$', '', 'g'),
  state
FROM ext_labor
