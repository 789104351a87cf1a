-- needs: readings roster supply filled hourly alerts votes
SELECT meter_id, CASE WHEN confidence_score >= 75 THEN 'HIGH' WHEN confidence_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END AS priority
FROM verdicts
