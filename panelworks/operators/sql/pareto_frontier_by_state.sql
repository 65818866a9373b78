WITH c AS ({{clean_panel}}),
s AS (
  SELECT state, fips, county,
    CASE WHEN households <> 0 THEN alice_households::DOUBLE / households END AS alice_pct,
    CASE WHEN households <> 0 THEN poverty_households::DOUBLE / households END AS poverty_pct
  FROM c WHERE year = 2023)
SELECT *, NOT EXISTS (
    SELECT 1 FROM s AS o
    WHERE o.state = s.state AND o.alice_pct >= s.alice_pct AND o.poverty_pct >= s.poverty_pct
      AND (o.alice_pct > s.alice_pct OR o.poverty_pct > s.poverty_pct)) AS pareto_frontier
FROM s
