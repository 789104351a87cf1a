-- needs: readings
SELECT a.meter_id, a."at", r.feeder_id, r.valid_from, r.valid_to
FROM (
  SELECT DISTINCT meter_id, "at" FROM readings, (VALUES (TIMESTAMP '2025-02-01'), (TIMESTAMP '2025-03-01'), (TIMESTAMP '2025-04-01')) m("at")
  UNION
  SELECT meter_id, generated_at AT TIME ZONE 'UTC' FROM saved_reports
) a
LEFT JOIN (
  SELECT meter_id, any_value(feeder_id) AS feeder_id, min("timestamp") AS valid_from,
         lead(min("timestamp")) OVER (PARTITION BY meter_id ORDER BY run) AS valid_to
  FROM (
    SELECT meter_id, feeder_id, "timestamp", sum(moved) OVER (PARTITION BY meter_id ORDER BY "timestamp") AS run
    FROM (SELECT *, CASE WHEN feeder_id IS DISTINCT FROM lag(feeder_id) OVER (PARTITION BY meter_id ORDER BY "timestamp") THEN 1 ELSE 0 END AS moved
          FROM readings)
  )
  GROUP BY meter_id, run
) r ON r.meter_id = a.meter_id AND r.valid_from <= a."at" AND (a."at" < r.valid_to OR r.valid_to IS NULL)
