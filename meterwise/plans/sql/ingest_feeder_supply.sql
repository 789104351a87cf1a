-- needs: supply
SELECT * FROM supply
