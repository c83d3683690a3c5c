-- Distinct users (all guests are one user) and visit rows per arm value.
SELECT variant, count(DISTINCT user_id) AS users, count(*) AS sessions
FROM clean_visits
GROUP BY variant
