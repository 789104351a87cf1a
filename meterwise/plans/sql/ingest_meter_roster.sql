-- needs: roster
SELECT * FROM roster
