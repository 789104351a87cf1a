-- needs: readings roster supply filled hourly alerts votes
SELECT meter_id, confidence_score FROM verdicts
