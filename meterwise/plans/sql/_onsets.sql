onsets AS (
  SELECT meter_id, cut.onset, cut.before_kwh, cut.after_kwh,
         CASE WHEN cut.after_kwh < 0.65 * cut.before_kwh THEN 'DROP' ELSE 'RISE' END AS change
  FROM (
    SELECT meter_id, arg_min({onset: onset, before_kwh: before_kwh, after_kwh: after_kwh}, {off: off, onset: onset}) AS cut
    FROM (
      SELECT c.meter_id, c.day AS onset, avg(d.level) FILTER (d.day < c.day) AS before_kwh, avg(d.level) FILTER (d.day >= c.day) AS after_kwh,
             var_pop(d.level) FILTER (d.day < c.day) * count(*) FILTER (d.day < c.day)
             + var_pop(d.level) FILTER (d.day >= c.day) * count(*) FILTER (d.day >= c.day) AS off
      FROM (SELECT meter_id, CAST("timestamp" AS DATE) AS day FROM readings GROUP BY ALL HAVING count(consumption_kwh) > 0) c
      JOIN (SELECT meter_id, CAST("timestamp" AS DATE) AS day, avg(consumption_kwh) AS level FROM readings GROUP BY ALL
            HAVING count(consumption_kwh) > 0) d USING (meter_id)
      GROUP BY c.meter_id, c.day
      HAVING count(*) FILTER (d.day < c.day) >= 7 AND count(*) FILTER (d.day >= c.day) >= 7
    )
    GROUP BY meter_id
  )
  WHERE cut.after_kwh < 0.65 * cut.before_kwh OR cut.after_kwh > 2.2 * cut.before_kwh
)
