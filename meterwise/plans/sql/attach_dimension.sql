-- needs: readings roster
SELECT m.meter_id, r.meter_id IS NOT NULL AS in_roster, r.locality, r.feeder_id, r.category, r.lat, r.lon
FROM (SELECT DISTINCT meter_id FROM readings) m LEFT JOIN roster r ON r.meter_id = m.meter_id
