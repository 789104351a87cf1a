-- needs: readings onsets
SELECT * FROM onsets
