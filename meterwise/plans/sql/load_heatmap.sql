-- needs: readings
SELECT CAST(h AS INTEGER) AS hour,
       avg(consumption_kwh) FILTER (WHERE d = 0) AS mon, avg(consumption_kwh) FILTER (WHERE d = 1) AS tue,
       avg(consumption_kwh) FILTER (WHERE d = 2) AS wed, avg(consumption_kwh) FILTER (WHERE d = 3) AS thu,
       avg(consumption_kwh) FILTER (WHERE d = 4) AS fri, avg(consumption_kwh) FILTER (WHERE d = 5) AS sat,
       avg(consumption_kwh) FILTER (WHERE d = 6) AS sun
FROM (SELECT extract(hour FROM "timestamp") AS h, isodow("timestamp") - 1 AS d, consumption_kwh FROM readings)
GROUP BY h
