WITH c AS ({{clean_panel}}),
f AS (SELECT fips,
        CASE WHEN households <> 0 THEN alice_households::DOUBLE / households END AS alice_pct,
        CASE WHEN households <> 0 THEN poverty_households::DOUBLE / households END AS poverty_pct,
        CASE WHEN households <> 0 THEN above_alice_households::DOUBLE / households END AS above_alice_pct,
        CASE WHEN households <> 0 THEN alice_households::DOUBLE / households END
          - CASE WHEN households <> 0 THEN poverty_households::DOUBLE / households END AS gap_pct,
        threshold_under_65, threshold_65_plus,
        CASE WHEN households >= 0 THEN ln(1 + households) END AS log_households,
        CASE WHEN alice_households >= 0 THEN ln(1 + alice_households) END AS log_alice_households
      FROM c WHERE year = 2023),
s AS (SELECT avg(alice_pct) m1, stddev_pop(alice_pct) s1, avg(poverty_pct) m2, stddev_pop(poverty_pct) s2,
             avg(above_alice_pct) m3, stddev_pop(above_alice_pct) s3, avg(gap_pct) m4, stddev_pop(gap_pct) s4,
             avg(threshold_under_65) m5, stddev_pop(threshold_under_65) s5,
             avg(threshold_65_plus) m6, stddev_pop(threshold_65_plus) s6,
             avg(log_households) m7, stddev_pop(log_households) s7,
             avg(log_alice_households) m8, stddev_pop(log_alice_households) s8 FROM f)
SELECT fips,
  CASE WHEN coalesce(s1, 0) = 0 THEN alice_pct * 0 ELSE (alice_pct - m1) / s1 END AS z_alice_pct,
  CASE WHEN coalesce(s2, 0) = 0 THEN poverty_pct * 0 ELSE (poverty_pct - m2) / s2 END AS z_poverty_pct,
  CASE WHEN coalesce(s3, 0) = 0 THEN above_alice_pct * 0 ELSE (above_alice_pct - m3) / s3 END AS z_above_alice_pct,
  CASE WHEN coalesce(s4, 0) = 0 THEN gap_pct * 0 ELSE (gap_pct - m4) / s4 END AS z_gap_pct,
  CASE WHEN coalesce(s5, 0) = 0 THEN threshold_under_65 * 0 ELSE (threshold_under_65 - m5) / s5 END AS z_threshold_under_65,
  CASE WHEN coalesce(s6, 0) = 0 THEN threshold_65_plus * 0 ELSE (threshold_65_plus - m6) / s6 END AS z_threshold_65_plus,
  CASE WHEN coalesce(s7, 0) = 0 THEN log_households * 0 ELSE (log_households - m7) / s7 END AS z_log_households,
  CASE WHEN coalesce(s8, 0) = 0 THEN log_alice_households * 0 ELSE (log_alice_households - m8) / s8 END AS z_log_alice_households
FROM f, s
