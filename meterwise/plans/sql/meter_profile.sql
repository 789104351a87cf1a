-- needs: readings filled
SELECT meter_id, avg(consumption_kwh) AS personal_baseline_kwh,
       stddev_samp(consumption_kwh) / greatest(avg(consumption_kwh), 0.001) AS volatility,
       coalesce(stddev_samp(consumption_kwh) / greatest(avg(consumption_kwh), 0.001) > 0.55, false) AS volatile
FROM filled GROUP BY meter_id
