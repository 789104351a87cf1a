-- needs: readings filled alerts
SELECT meter_id, avg(CASE WHEN soft_alert THEN 1.0 ELSE 0.0 END) AS alert_rate,
       avg(CASE WHEN soft_alert THEN 1.0 ELSE 0.0 END) >= 0.08 AS s1
FROM alerts WHERE "timestamp" >= (SELECT max("timestamp") FROM alerts) - INTERVAL 21 DAY
GROUP BY meter_id
