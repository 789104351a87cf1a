-- needs: readings
SELECT meter_id, CAST(max(CASE WHEN is_anomaly = 1 THEN 1 ELSE 0 END) AS INTEGER) AS ever_anomalous,
       arg_min(anomaly_type, "timestamp") FILTER (WHERE anomaly_type <> 'NORMAL') AS first_type
FROM readings GROUP BY meter_id
