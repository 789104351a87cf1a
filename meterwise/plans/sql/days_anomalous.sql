-- needs: readings roster filled alerts
SELECT r.meter_id, CAST(coalesce(d.n, 0) AS BIGINT) AS days_anomalous
FROM (SELECT DISTINCT meter_id FROM roster) r
LEFT JOIN (SELECT meter_id, count(DISTINCT CASE WHEN soft_alert THEN CAST("timestamp" AS DATE) END) AS n
           FROM alerts GROUP BY meter_id) d ON d.meter_id = r.meter_id
