-- Clean panel: latest delivery per (geo_id2, year) with a non-null year,
-- ties by larger households, then larger alice_households, nulls lowest.
SELECT * EXCLUDE (_rn), printf('%05d', geo_id2) AS fips
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY geo_id2, year
    ORDER BY loaded_at DESC, households DESC NULLS LAST, alice_households DESC NULLS LAST,
      poverty_households DESC NULLS LAST, above_alice_households DESC NULLS LAST,
      threshold_under_65 DESC NULLS LAST, threshold_65_plus DESC NULLS LAST) AS _rn
  FROM area_households
  WHERE year IS NOT NULL)
WHERE _rn = 1
