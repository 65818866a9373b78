SELECT geo_id2, year, loaded_at, state, county, households, poverty_households, alice_households,
  above_alice_households
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY geo_id2, year
    ORDER BY loaded_at DESC, households DESC NULLS LAST, alice_households DESC NULLS LAST,
      poverty_households DESC NULLS LAST, above_alice_households DESC NULLS LAST,
      threshold_under_65 DESC NULLS LAST, threshold_65_plus DESC NULLS LAST) AS _rn
  FROM area_households
  WHERE year IS NOT NULL AND loaded_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')
WHERE _rn = 1
