SELECT rec_id, received_at, sha256(payload) AS payload_hash FROM (
  SELECT *, row_number() OVER (PARTITION BY payload ORDER BY received_at, rec_id) AS rn
  FROM recommendations WHERE payload IS NOT NULL AND payload <> '')
WHERE rn = 1
