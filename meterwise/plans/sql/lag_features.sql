-- needs: readings supply filled hourly
SELECT feeder_id, hour_ts, lag(total_kwh, 1) OVER w AS lag_1h, lag(total_kwh, 24) OVER w AS lag_24h,
       lag(total_kwh, 168) OVER w AS lag_168h
FROM hourly_demand WINDOW w AS (PARTITION BY feeder_id ORDER BY hour_ts)
