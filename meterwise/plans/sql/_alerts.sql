zscores AS (
  SELECT meter_id, "timestamp",
         (consumption_kwh - avg(consumption_kwh) OVER (PARTITION BY meter_id)) /
         CASE WHEN coalesce(stddev_samp(consumption_kwh) OVER (PARTITION BY meter_id), 0) = 0 THEN 0.001
              ELSE stddev_samp(consumption_kwh) OVER (PARTITION BY meter_id) END AS z_personal
  FROM filled
),
alerts AS (
  SELECT meter_id, "timestamp", if_score,
         if_score < quantile_cont(if_score, 0.05) OVER (PARTITION BY meter_id) AS soft_alert
  FROM (SELECT meter_id, "timestamp", -abs(z_personal) AS if_score FROM zscores WHERE z_personal IS NOT NULL)
),
peer_daily AS (
  SELECT f.meter_id, CAST(f."timestamp" AS DATE) AS date,
         avg(abs(f.consumption_kwh - s.med) / CASE WHEN coalesce(s.sd, 0) = 0 THEN 0.001 ELSE s.sd END) AS daily_z
  FROM filled f LEFT JOIN (
    SELECT "timestamp", locality, category, median(consumption_kwh) AS med, stddev_samp(consumption_kwh) AS sd
    FROM filled WHERE consumption_kwh IS NOT NULL GROUP BY ALL
  ) s ON s."timestamp" = f."timestamp" AND s.locality = f.locality AND s.category = f.category
  GROUP BY ALL
),
peer_runs AS (
  SELECT meter_id, CAST(coalesce(max(CASE WHEN ok THEN rn - last_fail END), 0) AS BIGINT) AS longest_run
  FROM (
    SELECT meter_id, ok, rn,
           coalesce(max(CASE WHEN NOT ok THEN rn END) OVER (PARTITION BY meter_id ORDER BY date
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS last_fail
    FROM (SELECT meter_id, date, coalesce(daily_z > 2.5, false) AS ok,
                 row_number() OVER (PARTITION BY meter_id ORDER BY date) AS rn FROM peer_daily)
  ) GROUP BY meter_id
)
