-- needs: readings filled alerts
SELECT meter_id, longest_run, longest_run >= 3 AS s2 FROM peer_runs
