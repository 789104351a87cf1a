hourly_demand AS (
  SELECT feeder_id, date_trunc('hour', "timestamp") AS hour_ts,
         coalesce(sum(consumption_kwh), 0.0) AS total_kwh, CAST(count(DISTINCT meter_id) AS BIGINT) AS meters
  FROM filled GROUP BY ALL
),
hourly_supply AS (
  SELECT feeder_id, date_trunc('hour', "timestamp") AS hour_ts,
         sum(total_kwh) AS supply_kwh, CAST(count(total_kwh) AS BIGINT) AS slots
  FROM supply GROUP BY ALL
),
balance AS (
  SELECT d.feeder_id, d.hour_ts, d.total_kwh, s.supply_kwh,
         (d.total_kwh - s.supply_kwh) / greatest(abs(s.supply_kwh), 0.001) AS gap_pct
  FROM hourly_demand d JOIN hourly_supply s ON d.feeder_id = s.feeder_id AND d.hour_ts = s.hour_ts
  WHERE s.slots = 4
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY hour_ts) AS rn FROM balance
),
runs AS (
  SELECT *, rn - coalesce(max(CASE WHEN NOT (abs(gap_pct) > 0.12) THEN rn END)
                 OVER (PARTITION BY feeder_id ORDER BY hour_ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run_position
  FROM ranked
),
breaches AS (
  SELECT feeder_id, hour_ts, gap_pct, CAST(run_position AS BIGINT) AS run_position
  FROM runs WHERE abs(gap_pct) > 0.12 AND run_position >= 2
),
gaps AS (
  SELECT feeder_id, max(abs(gap_pct)) AS max_abs_gap, arg_max(gap_pct, (abs(gap_pct), gap_pct)) AS signed_gap,
         CAST(count(*) AS BIGINT) AS hours
  FROM balance GROUP BY feeder_id
),
first_feeder AS (
  SELECT meter_id, arg_min(feeder_id, "timestamp") AS first_feeder FROM readings GROUP BY meter_id
)
