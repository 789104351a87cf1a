-- needs: readings filled
SELECT meter_id, "timestamp", category, consumption_kwh FROM filled
