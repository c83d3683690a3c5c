-- Seconds from an action to its first receipt, and the share received after the visit's last action.
, acts AS (
    SELECT event_id, session_id, event_type, event_ts, product_id, min(received_ts) AS received FROM clean_actions WHERE event_ts IS NOT NULL GROUP BY ALL
),
timed AS (
    SELECT *, (epoch_us(received) - epoch_us(event_ts)) / 1e6 AS lag, (max({'at': event_ts, 'r': received}) OVER (PARTITION BY session_id)).r AS last_received FROM acts
)
SELECT event_type, count(*) AS actions, quantile_cont(lag, 0.5) AS lag_p50, quantile_cont(lag, 0.9) AS lag_p90, quantile_cont(lag, 0.99) AS lag_p99,
    max(lag) AS lag_max, count(*) FILTER (received > last_received) / count(*) AS late_share
FROM timed WHERE event_type IS NOT NULL GROUP BY event_type
