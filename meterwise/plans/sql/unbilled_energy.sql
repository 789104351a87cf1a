-- needs: readings roster supply filled hourly alerts votes onsets
SELECT l.meter_id, l.month, l.expected_kwh, l.metered_kwh, l.expected_kwh - l.metered_kwh AS unbilled_kwh, v.flag_status,
       CASE WHEN v.flag_status = 'FLAGGED' THEN v.rule WHEN v.flag_status IS NOT NULL THEN 'NORMAL' END AS anomaly_type
FROM (
  SELECT f.meter_id, CAST(date_trunc('month', f."timestamp") AS DATE) AS month, sum(f.consumption_kwh) AS metered_kwh,
         sum(coalesce(h.usual, m.usual)) AS expected_kwh
  FROM filled f
  JOIN (SELECT * FROM onsets WHERE change = 'DROP') o USING (meter_id)
  JOIN (SELECT meter_id, avg(consumption_kwh) AS usual FROM filled JOIN onsets USING (meter_id) WHERE "timestamp" < onset GROUP BY ALL) m
    USING (meter_id)
  LEFT JOIN (SELECT meter_id, dayofweek("timestamp") AS d, hour("timestamp") AS h, avg(consumption_kwh) AS usual
             FROM filled JOIN onsets USING (meter_id) WHERE "timestamp" < onset GROUP BY ALL) h
    ON h.meter_id = f.meter_id AND h.d = dayofweek(f."timestamp") AND h.h = hour(f."timestamp")
  WHERE f."timestamp" >= o.onset
  GROUP BY ALL
) l
LEFT JOIN verdicts v ON v.meter_id = l.meter_id
