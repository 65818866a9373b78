WITH c AS ({{clean_panel}}),
m AS (SELECT median(households::DOUBLE) AS mh, median(threshold_under_65) AS m1,
             median(threshold_65_plus) AS m2 FROM c)
SELECT fips, year, coalesce(households::DOUBLE, mh, 0.0) AS households,
  coalesce(threshold_under_65, m1, 0.0) AS threshold_under_65,
  coalesce(threshold_65_plus, m2, 0.0) AS threshold_65_plus
FROM c, m
