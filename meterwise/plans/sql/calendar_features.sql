-- needs: readings
SELECT meter_id, "timestamp",
       extract(hour FROM "timestamp") + extract(minute FROM "timestamp") / 60.0 AS hour_of_day,
       CAST(extract(hour FROM "timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       isodow("timestamp") - 1 >= 5 AS is_weekend,
       CAST(month("timestamp") AS INTEGER) AS month,
       CAST(dayofyear("timestamp") AS INTEGER) AS day_of_year,
       CAST("timestamp" AS DATE) AS date
FROM readings
