-- needs: readings roster supply filled hourly alerts votes
SELECT meter_id, rule, CASE WHEN flag_status = 'FLAGGED' THEN rule ELSE 'NORMAL' END AS anomaly_type FROM verdicts
