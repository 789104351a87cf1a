roster AS (
  SELECT DISTINCT ON (meter_id) meter_id, locality, feeder_id, category, lat, lon
  FROM meter_roster WHERE meter_id IS NOT NULL ORDER BY meter_id
)
