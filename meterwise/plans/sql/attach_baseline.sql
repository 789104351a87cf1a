-- needs: readings supply filled hourly
SELECT t.feeder_id, t.hour_ts, coalesce(b.baseline_kwh, avg(t.total_kwh) OVER (PARTITION BY t.feeder_id)) AS baseline_kwh,
       b.baseline_kwh IS NULL AS from_fallback
FROM (SELECT * FROM hourly_demand WHERE hour_ts >= (SELECT min(hour_ts) FROM hourly_demand) + INTERVAL 75 DAY) t
LEFT JOIN (
  SELECT feeder_id, extract(hour FROM hour_ts) AS h, isodow(hour_ts) - 1 AS d, avg(total_kwh) AS baseline_kwh
  FROM hourly_demand WHERE hour_ts < (SELECT min(hour_ts) FROM hourly_demand) + INTERVAL 75 DAY
  GROUP BY ALL
) b ON b.feeder_id = t.feeder_id AND b.h = extract(hour FROM t.hour_ts) AND b.d = isodow(t.hour_ts) - 1
