WITH c AS ({{clean_panel}}),
s AS (
  SELECT *,
    CASE WHEN households <> 0 THEN alice_households::DOUBLE / households END AS alice_pct,
    CASE WHEN households <> 0 THEN poverty_households::DOUBLE / households END AS poverty_pct,
    CASE WHEN households <> 0 THEN above_alice_households::DOUBLE / households END AS above_alice_pct
  FROM c)
SELECT fips, year, geo_id2, state, county,
  regexp_replace(replace(lower(county), ' county', ''), '^[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+|[\s\x{a0}\x{1c}-\x{1f}\x{85}\x{2028}\x{2029}\x{3000}]+$', '', 'g') AS county_name_norm,
  households, poverty_households, alice_households, above_alice_households,
  threshold_under_65, threshold_65_plus, alice_pct, poverty_pct, above_alice_pct,
  alice_pct - poverty_pct AS gap_pct,
  CASE WHEN alice_households IS NULL OR poverty_households IS NULL THEN NULL
       WHEN poverty_households = 0 THEN 0.0
       ELSE alice_households::DOUBLE / poverty_households END AS alice_to_poverty_ratio,
  round_even(alice_pct, 4) AS alice_pct_rounded,
  round_even(poverty_pct, 4) AS poverty_pct_rounded,
  round_even(above_alice_pct, 4) AS above_alice_pct_rounded,
  round_even(alice_pct - poverty_pct, 4) AS gap_pct_rounded
FROM s
