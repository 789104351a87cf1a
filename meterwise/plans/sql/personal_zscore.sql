-- needs: readings filled
SELECT meter_id, "timestamp",
       (consumption_kwh - avg(consumption_kwh) OVER w) /
       CASE WHEN coalesce(stddev_samp(consumption_kwh) OVER w, 0) = 0 THEN 0.001 ELSE stddev_samp(consumption_kwh) OVER w END AS z_personal
FROM filled WINDOW w AS (PARTITION BY meter_id)
