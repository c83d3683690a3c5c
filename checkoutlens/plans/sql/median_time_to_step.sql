-- Median seconds from the start of a visit to three of its steps.
, times AS (SELECT session_id, event_type, min(event_ts) AS first_ts FROM clean_actions WHERE event_ts IS NOT NULL GROUP BY ALL),
stages AS (SELECT unnest(['Add to Cart', 'Checkout', 'Purchase']) AS stage, unnest(['add_to_cart', 'begin_checkout', 'purchase']) AS event_type)
SELECT variant_label, stage, median(date_diff('microsecond', start_ts, first_ts) / 1e6) AS median_sec
FROM known_flagged_visits v CROSS JOIN stages s LEFT JOIN times t ON t.session_id = v.session_id AND t.event_type = s.event_type
GROUP BY variant_label, stage
