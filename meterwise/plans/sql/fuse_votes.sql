-- needs: readings roster supply filled hourly alerts votes
SELECT meter_id, stages, flag_status FROM verdicts
