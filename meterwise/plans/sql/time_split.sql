-- needs: readings
SELECT meter_id, "timestamp", "timestamp" < (SELECT min("timestamp") FROM readings) + INTERVAL 60 DAY AS is_train
FROM readings
