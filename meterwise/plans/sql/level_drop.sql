-- needs: readings filled
SELECT meter_id, first_mean, last_mean, coalesce(last_mean < 0.65 * first_mean, false) AS low_use
FROM (
  SELECT meter_id, avg(CASE WHEN rn <= 1344 THEN consumption_kwh END) AS first_mean,
         avg(CASE WHEN rn > n - 1344 THEN consumption_kwh END) AS last_mean
  FROM (SELECT meter_id, consumption_kwh, row_number() OVER (PARTITION BY meter_id ORDER BY "timestamp") AS rn,
               count(*) OVER (PARTITION BY meter_id) AS n FROM filled)
  GROUP BY meter_id
)
