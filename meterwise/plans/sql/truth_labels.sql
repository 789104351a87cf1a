-- needs: readings roster
SELECT r.meter_id,
       CASE WHEN m.mode_type IS NOT NULL THEN m.mode_type
            WHEN m.meter_id IS NOT NULL AND r.feeder_id IN (SELECT unnest(feeder_loss_feeders) FROM fault_cohorts) THEN 'FEEDER_LOSS'
            ELSE 'NORMAL' END AS truth
FROM roster r LEFT JOIN (
  SELECT meter_id, arg_min(t, (-n, t)) AS mode_type
  FROM (SELECT meter_id, CASE WHEN anomaly_type <> 'NORMAL' THEN anomaly_type END AS t, count(*) AS n
        FROM readings GROUP BY ALL)
  GROUP BY meter_id
) m ON m.meter_id = r.meter_id
