-- needs: readings
SELECT CAST(count(DISTINCT meter_id) AS BIGINT) AS meters,
       list_sort(list(DISTINCT feeder_id)) AS feeders, list_sort(list(DISTINCT locality)) AS localities
FROM readings
