-- needs: readings filled alerts
SELECT * FROM alerts
