-- needs: readings
SELECT feeder_id, min(slot) AS start_ts, max(slot) + INTERVAL 15 MINUTE AS end_ts, count(DISTINCT meter_id) AS meters,
       count(*) AS lost_slots, max(at_once) AS peak_meters
FROM (
  SELECT *, slot - INTERVAL 15 MINUTE * dense_rank() OVER (PARTITION BY feeder_id ORDER BY slot) AS session,
         count(*) OVER (PARTITION BY feeder_id, slot) AS at_once
  FROM (
    SELECT s.meter_id, s.slot, (SELECT arg_max(r.feeder_id, r."timestamp") FROM readings r
                                WHERE r.meter_id = s.meter_id AND r."timestamp" <= s.first_slot) AS feeder_id
    FROM (
      SELECT *, min(slot) OVER run AS first_slot, count(*) OVER run AS slots
      FROM (
        SELECT *, slot - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY meter_id ORDER BY slot) AS outage
        FROM (
          SELECT meter_id, unnest(generate_series(min("timestamp"), (SELECT max("timestamp") FROM readings), INTERVAL 15 MINUTE)) AS slot
          FROM readings GROUP BY meter_id
        ) g
        WHERE NOT EXISTS (SELECT 1 FROM readings v WHERE v.meter_id = g.meter_id AND v."timestamp" = g.slot AND v.consumption_kwh IS NOT NULL)
      )
      WINDOW run AS (PARTITION BY meter_id, outage)
    ) s
    WHERE s.slots >= 4
  )
)
GROUP BY feeder_id, session
