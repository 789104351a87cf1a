-- needs: readings
SELECT meter_id, "timestamp", consumption_kwh, CAST(pos AS INTEGER) AS pos
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp" DESC) AS pos FROM readings)
WHERE pos <= 24
