-- needs: roster
SELECT r.meter_id, r.feeder_id, r.feeder_id IN (SELECT unnest(feeder_loss_feeders) FROM fault_cohorts) AS on_loss_feeder
FROM roster r
