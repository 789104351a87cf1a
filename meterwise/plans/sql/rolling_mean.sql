-- needs: readings filled
SELECT meter_id, "timestamp",
       CASE WHEN count(consumption_kwh) OVER w >= 12 THEN avg(consumption_kwh) OVER w END AS rolling_mean_24h
FROM filled WINDOW w AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 95 PRECEDING AND CURRENT ROW)
