WITH c AS ({{clean_panel}}),
n AS (SELECT *, regexp_replace(replace(lower(county), ' county', ''), '^[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+|[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+$', '', 'g') AS county_name_norm FROM c)
SELECT state, county_name_norm, year, count(*) AS areas,
  sum(households) AS households, sum(poverty_households) AS poverty_households,
  sum(alice_households) AS alice_households, sum(above_alice_households) AS above_alice_households,
  CASE WHEN sum(households) <> 0 THEN sum(alice_households)::DOUBLE / sum(households) END AS alice_pct,
  CASE WHEN sum(households) <> 0 THEN sum(poverty_households)::DOUBLE / sum(households) END AS poverty_pct
FROM n GROUP BY state, county_name_norm, year
