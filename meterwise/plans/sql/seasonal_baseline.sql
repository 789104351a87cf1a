-- needs: readings supply filled hourly
SELECT feeder_id, CAST(extract(hour FROM hour_ts) AS INTEGER) AS hour_of_day,
       CAST(isodow(hour_ts) - 1 AS INTEGER) AS day_of_week, avg(total_kwh) AS baseline_kwh
FROM hourly_demand WHERE hour_ts < (SELECT min(hour_ts) FROM hourly_demand) + INTERVAL 75 DAY
GROUP BY ALL
