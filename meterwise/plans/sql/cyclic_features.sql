-- needs: readings supply filled hourly
SELECT feeder_id, hour_ts,
       sin(2 * pi() * extract(hour FROM hour_ts) / 24) AS hour_sin, cos(2 * pi() * extract(hour FROM hour_ts) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(hour_ts) - 1) / 7) AS dow_sin, cos(2 * pi() * (isodow(hour_ts) - 1) / 7) AS dow_cos
FROM hourly_demand
