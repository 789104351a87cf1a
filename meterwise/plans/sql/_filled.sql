positioned AS (
  SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp") AS pos,
         CASE WHEN consumption_kwh IS NOT NULL THEN row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp") END AS vpos
  FROM readings
),
neighbours AS (
  SELECT *,
    last_value(vpos IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a_pos,
    last_value(CASE WHEN vpos IS NOT NULL THEN consumption_kwh END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a_v,
    first_value(vpos IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_pos,
    first_value(CASE WHEN vpos IS NOT NULL THEN consumption_kwh END IGNORE NULLS) OVER (PARTITION BY meter_id ORDER BY "timestamp" ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS b_v
  FROM positioned
),
interpolated AS (
  SELECT meter_id, locality, feeder_id, category, "timestamp", is_anomaly, anomaly_type,
         consumption_kwh IS NULL AS was_null,
         CASE WHEN consumption_kwh IS NOT NULL THEN consumption_kwh
              WHEN a_pos IS NOT NULL AND b_pos IS NOT NULL THEN a_v + (b_v - a_v) * (pos - a_pos) / (b_pos - a_pos)
              WHEN a_pos IS NOT NULL THEN a_v
              ELSE b_v END AS consumption_kwh
  FROM neighbours
),
medians AS (
  SELECT category, median(consumption_kwh) AS med FROM interpolated WHERE consumption_kwh IS NOT NULL GROUP BY category
),
filled AS (
  SELECT i.* REPLACE (coalesce(i.consumption_kwh, m.med) AS consumption_kwh)
  FROM interpolated i LEFT JOIN medians m ON i.category = m.category
)
