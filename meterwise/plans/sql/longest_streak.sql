-- needs: readings filled alerts
SELECT meter_id, longest_run FROM peer_runs
