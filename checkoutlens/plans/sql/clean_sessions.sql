-- The cleaned visits.
SELECT * FROM clean_visits
