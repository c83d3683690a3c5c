-- How often each action follows another, per arm; 'start' and 'exit' at the ends of a visit.
, acts AS (SELECT DISTINCT session_id, event_id, event_type, event_ts FROM clean_actions WHERE event_type IS NOT NULL AND event_ts IS NOT NULL),
ordered AS (
    SELECT session_id, event_type, event_ts, lead(event_type) OVER w AS following, lead(event_ts) OVER w AS following_ts, lag(event_type) OVER w AS before
    FROM acts WINDOW w AS (PARTITION BY session_id ORDER BY event_ts, event_id, event_type)
),
steps AS (
    SELECT session_id, event_type AS action, coalesce(following, 'exit') AS next_action, epoch_us(following_ts) - epoch_us(event_ts) AS micros FROM ordered
    UNION ALL
    SELECT session_id, 'start', event_type, NULL FROM ordered WHERE before IS NULL
)
SELECT variant, action, next_action, count(*) AS times, count(*) / sum(count(*)) OVER (PARTITION BY variant, action) AS share, median(micros) / 1e6 AS median_seconds
FROM steps JOIN (SELECT DISTINCT session_id, variant FROM clean_visits) USING (session_id)
GROUP BY variant, action, next_action
