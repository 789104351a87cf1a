-- needs: roster
SELECT feeder_id, arg_min(locality, (-meters, locality)) AS locality, max(meters) AS meters
FROM (SELECT feeder_id, locality, CAST(count(DISTINCT meter_id) AS BIGINT) AS meters FROM roster GROUP BY ALL)
GROUP BY feeder_id
