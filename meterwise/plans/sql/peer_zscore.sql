-- needs: readings filled
SELECT f.meter_id, f."timestamp",
       abs(f.consumption_kwh - s.med) / CASE WHEN coalesce(s.sd, 0) = 0 THEN 0.001 ELSE s.sd END AS z_peer
FROM filled f LEFT JOIN (
  SELECT "timestamp", locality, category, median(consumption_kwh) AS med, stddev_samp(consumption_kwh) AS sd
  FROM filled WHERE consumption_kwh IS NOT NULL GROUP BY ALL
) s ON s."timestamp" = f."timestamp" AND s.locality = f.locality AND s.category = f.category
