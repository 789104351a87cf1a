readings AS (
  SELECT meter_id, locality, feeder_id, category, "timestamp", consumption_kwh, is_anomaly, anomaly_type, received_at
  FROM (
    SELECT r.* REPLACE (CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END AS consumption_kwh),
           row_number() OVER (
             PARTITION BY meter_id, "timestamp"
             ORDER BY received_at DESC NULLS LAST,
                      CASE WHEN isnan(consumption_kwh) THEN NULL ELSE consumption_kwh END DESC NULLS LAST,
                      locality DESC, feeder_id DESC, category DESC, is_anomaly DESC, anomaly_type DESC) AS rn
    FROM meter_readings r
    WHERE meter_id IS NOT NULL AND "timestamp" IS NOT NULL
      AND extract(minute FROM "timestamp") % 15 = 0 AND extract(microseconds FROM "timestamp") % 60000000 = 0
  ) WHERE rn = 1
)
