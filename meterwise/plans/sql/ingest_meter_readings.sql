-- needs: readings
SELECT * FROM readings
