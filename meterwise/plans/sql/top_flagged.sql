-- needs: readings roster supply filled hourly alerts votes
SELECT CAST(row_number() OVER (ORDER BY v.confidence_score DESC, v.meter_id) AS INTEGER) AS rank, v.meter_id,
       v.confidence_score, v.rule AS anomaly_type, r.locality, r.feeder_id
FROM verdicts v JOIN roster r ON r.meter_id = v.meter_id
WHERE v.flag_status = 'FLAGGED'
ORDER BY v.confidence_score DESC, v.meter_id
LIMIT 5
