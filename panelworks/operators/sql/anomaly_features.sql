WITH c AS ({{clean_panel}}),
s AS (SELECT fips, year, county, state,
        CASE WHEN households <> 0 THEN alice_households::DOUBLE / households END AS a,
        CASE WHEN households <> 0 THEN poverty_households::DOUBLE / households END AS p
      FROM c),
d AS (SELECT fips, year, county, state,
        a - lag(a) OVER (PARTITION BY fips ORDER BY year) AS delta_alice,
        p - lag(p) OVER (PARTITION BY fips ORDER BY year) AS delta_poverty,
        a - p AS gap_pct
      FROM s)
SELECT fips, year, county, state, delta_alice, delta_poverty, gap_pct,
  CASE WHEN abs(delta_alice) >= abs(delta_poverty) THEN 'ALICE_pct shift dominates'
       ELSE 'Poverty_pct shift dominates' END AS reason
FROM d
