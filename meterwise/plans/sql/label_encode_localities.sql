-- needs: roster
SELECT locality, CAST(row_number() OVER (ORDER BY locality) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT arg_min(locality, (-meters, locality)) AS locality
      FROM (SELECT feeder_id, locality, count(DISTINCT meter_id) AS meters FROM roster GROUP BY ALL)
      GROUP BY feeder_id)
