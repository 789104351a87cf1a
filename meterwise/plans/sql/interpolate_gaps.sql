-- needs: readings filled
SELECT meter_id, "timestamp", consumption_kwh, was_null FROM interpolated
