-- needs: readings supply filled hourly
SELECT * FROM hourly_demand
