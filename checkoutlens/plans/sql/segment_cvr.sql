-- Conversion per device and per channel.
SELECT 'device' AS dimension, device AS segment, variant_label, count(*) AS sessions, avg(has_purchase) AS cvr FROM known_flagged_visits WHERE device IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'channel', channel, variant_label, count(*), avg(has_purchase) FROM known_flagged_visits WHERE channel IS NOT NULL GROUP BY ALL
