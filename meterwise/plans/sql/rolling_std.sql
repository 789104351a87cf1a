-- needs: readings filled
SELECT meter_id, "timestamp",
       CASE WHEN count(consumption_kwh) OVER w >= 48 THEN stddev_samp(consumption_kwh) OVER w END AS rolling_std_7d
FROM filled WINDOW w AS (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 671 PRECEDING AND CURRENT ROW)
