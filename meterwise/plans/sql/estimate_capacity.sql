-- needs: readings supply filled hourly
SELECT feeder_id, quantile_cont(total_kwh, 0.98) * 1.25 + 50 AS capacity_kwh
FROM hourly_demand WHERE hour_ts < (SELECT min(hour_ts) FROM hourly_demand) + INTERVAL 75 DAY
GROUP BY feeder_id
