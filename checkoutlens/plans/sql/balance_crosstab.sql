-- Visits of both arms per device and channel.
SELECT device, channel, nullif(count(*) FILTER (variant = 'a'), 0) AS sessions_a, nullif(count(*) FILTER (variant = 'b'), 0) AS sessions_b
FROM known_flagged_visits WHERE variant IN ('a', 'b') AND device IS NOT NULL AND channel IS NOT NULL GROUP BY device, channel
