-- needs:
SELECT CAST(count(*) AS BIGINT) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT meter_id, "timestamp" FROM meter_readings)) AS distinct_keys,
       CAST(count(*) AS BIGINT) - (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM meter_readings)) AS repeated_rows,
       CAST(count(DISTINCT meter_id) AS BIGINT) AS meters, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       CAST(count(*) FILTER (WHERE consumption_kwh IS NULL) AS BIGINT) AS null_kwh,
       CAST(count(*) FILTER (WHERE isnan(consumption_kwh)) AS BIGINT) AS nan_kwh,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) FILTER (WHERE consumption_kwh IS NULL) + count(*) FILTER (WHERE isnan(consumption_kwh))) / count(*) END AS gap_pct,
       CAST(count(*) FILTER (WHERE received_at > "timestamp" + INTERVAL 24 HOUR) AS BIGINT) AS late_rows
FROM meter_readings
