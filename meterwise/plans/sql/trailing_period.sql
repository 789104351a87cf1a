-- needs: readings
SELECT meter_id, "timestamp", consumption_kwh, is_anomaly, anomaly_type
FROM (SELECT *, max("timestamp") OVER (PARTITION BY meter_id) AS anchor FROM readings)
WHERE "timestamp" >= anchor - INTERVAL 7 DAY
