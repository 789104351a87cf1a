-- needs: readings supply filled hourly
SELECT d.feeder_id, d.hour_ts, d.total_kwh / greatest(coalesce(c.capacity_kwh, 0), 0.000001) AS ratio,
       CASE WHEN d.total_kwh / greatest(coalesce(c.capacity_kwh, 0), 0.000001) < 0.70 THEN 'LOW'
            WHEN d.total_kwh / greatest(coalesce(c.capacity_kwh, 0), 0.000001) < 0.85 THEN 'MEDIUM'
            WHEN d.total_kwh / greatest(coalesce(c.capacity_kwh, 0), 0.000001) < 0.95 THEN 'HIGH'
            ELSE 'CRITICAL' END AS risk_level
FROM hourly_demand d LEFT JOIN (
  SELECT feeder_id, quantile_cont(total_kwh, 0.98) * 1.25 + 50 AS capacity_kwh
  FROM hourly_demand WHERE hour_ts < (SELECT min(hour_ts) FROM hourly_demand) + INTERVAL 75 DAY
  GROUP BY feeder_id
) c ON c.feeder_id = d.feeder_id
