-- needs: readings roster supply filled hourly alerts votes
SELECT anomaly_type,
       CASE WHEN tp + fp + fn = 0 THEN 1.0 WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
       CASE WHEN tp + fp + fn = 0 THEN 1.0 WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN tp + fp + fn = 0 THEN 1.0
            WHEN tp = 0 THEN 0.0
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM (
  SELECT k.anomaly_type,
         CAST(count(*) FILTER (WHERE x.pred = k.anomaly_type AND x.truth = k.anomaly_type) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE x.pred = k.anomaly_type AND x.truth <> k.anomaly_type) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE x.pred <> k.anomaly_type AND x.truth = k.anomaly_type) AS DOUBLE) AS fn
  FROM (VALUES ('THEFT'), ('TAMPERING'), ('PEER_DEVIATION'), ('FEEDER_LOSS')) k(anomaly_type)
  LEFT JOIN (SELECT CASE WHEN v.flag_status = 'FLAGGED' THEN v.rule ELSE 'NORMAL' END AS pred, tr.truth
             FROM verdicts v JOIN truth tr ON tr.meter_id = v.meter_id) x ON true
  GROUP BY k.anomaly_type
)
