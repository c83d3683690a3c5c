-- The smallest lift a test with seven days of visits per arm can detect.
, tested AS (SELECT * FROM known_flagged_visits WHERE variant IN ('a', 'b') AND start_ts IS NOT NULL),
long AS (
    SELECT 'All' AS dimension, 'all' AS segment, variant, has_purchase FROM tested
    UNION ALL SELECT 'Channel', channel, variant, has_purchase FROM tested WHERE channel IS NOT NULL
    UNION ALL SELECT 'User Type', is_new_user::text, variant, has_purchase FROM tested WHERE is_new_user IS NOT NULL
    UNION ALL SELECT 'City Tier', city_tier::text, variant, has_purchase FROM tested WHERE city_tier IS NOT NULL
),
rates AS (
    SELECT dimension, segment, 7.0::double * count(*) / (SELECT date_diff('day', min(start_ts), max(start_ts)) + 1 FROM tested) AS per_arm,
        avg(has_purchase) FILTER (variant = 'a') AS a, avg(has_purchase) FILTER (variant = 'b') AS b
    FROM long GROUP BY dimension, segment
)
SELECT dimension, segment, per_arm AS sessions_per_arm, a AS base_cvr,
    CASE WHEN b IS NULL THEN NULL WHEN a = 0 THEN 0 ELSE (b - a) / a END AS observed_lift,
    CASE WHEN a > 0 THEN 2.801585 * sqrt(2 * a * (1 - a) / per_arm) / a END AS detectable_lift
FROM rates
