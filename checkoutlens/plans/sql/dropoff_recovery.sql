-- Visits without a purchase, and the next visit of the same user that has one.
, known AS (SELECT row_number() OVER () AS n, * FROM flagged_visits WHERE user_id <> 'guest' AND start_ts IS NOT NULL),
lost AS (
    SELECT l.n, l.variant, any_value(l.start_ts) AS start_ts, min(b.start_ts) AS won_ts,
        any_value(CASE WHEN l.has_payment_attempt = 1 THEN 'payment_attempt' WHEN l.has_begin_checkout = 1 THEN 'begin_checkout'
            WHEN l.has_add_to_cart = 1 THEN 'add_to_cart' WHEN l.has_product_view = 1 THEN 'product_view' ELSE 'none' END) AS furthest_step
    FROM known l LEFT JOIN known b ON b.user_id = l.user_id AND b.has_purchase = 1 AND b.start_ts > l.start_ts
    WHERE l.has_purchase = 0 GROUP BY l.n, l.variant
)
SELECT variant, furthest_step, count(*) AS lost_visits, count(won_ts) AS won_back, count(won_ts) / count(*) AS won_back_rate,
    median(date_diff('microsecond', start_ts, won_ts) / 86400e6) AS median_days
FROM lost GROUP BY variant, furthest_step
