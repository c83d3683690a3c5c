-- Shared common-table expressions: the cleaned tables.
-- Cleaning drops exact copies, then trims Unicode white space from both ends
-- of every text value and lower-cases it.
edge AS (
    SELECT '^[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$' AS p
),
visits AS (
    SELECT
        lower(regexp_replace(session_id, (SELECT p FROM edge), '', 'g')) AS session_id,
        lower(regexp_replace(user_id, (SELECT p FROM edge), '', 'g')) AS user_id,
        session_start_ts,
        lower(regexp_replace(device, (SELECT p FROM edge), '', 'g')) AS device,
        lower(regexp_replace(channel, (SELECT p FROM edge), '', 'g')) AS channel,
        lower(regexp_replace(campaign_id, (SELECT p FROM edge), '', 'g')) AS campaign_id,
        is_new_user,
        lower(regexp_replace(variant, (SELECT p FROM edge), '', 'g')) AS variant,
        lower(regexp_replace(landing_page, (SELECT p FROM edge), '', 'g')) AS landing_page
    FROM (SELECT DISTINCT * FROM web_sessions)
),
clean_visits AS (
    SELECT
        session_id,
        coalesce(user_id, 'guest') AS user_id,
        session_start_ts,
        CASE WHEN coalesce(variant, 'not-eligible') IN ('a', 'b') THEN 'web' ELSE coalesce(device, 'unknown') END AS device,
        channel,
        campaign_id,
        is_new_user,
        coalesce(variant, 'not-eligible') AS variant,
        landing_page
    FROM visits
),
clean_campaign_rows AS (
    SELECT
        lower(regexp_replace(campaign_id, (SELECT p FROM edge), '', 'g')) AS campaign_id,
        lower(regexp_replace(campaign_name, (SELECT p FROM edge), '', 'g')) AS campaign_name,
        lower(regexp_replace(channel, (SELECT p FROM edge), '', 'g')) AS channel,
        start_date,
        end_date,
        daily_budget
    FROM (SELECT DISTINCT * FROM campaigns)
),
clean_actions AS (
    SELECT
        lower(regexp_replace(session_id, (SELECT p FROM edge), '', 'g')) AS session_id,
        lower(regexp_replace(event_type, (SELECT p FROM edge), '', 'g')) AS event_type,
        lower(regexp_replace(product_id, (SELECT p FROM edge), '', 'g')) AS product_id,
        event_id,
        event_ts,
        received_ts
    FROM (SELECT DISTINCT * FROM session_events)
),
order_rows AS (
    SELECT
        lower(regexp_replace(order_id, (SELECT p FROM edge), '', 'g')) AS order_id,
        lower(regexp_replace(session_id, (SELECT p FROM edge), '', 'g')) AS session_id,
        lower(regexp_replace(user_id, (SELECT p FROM edge), '', 'g')) AS user_id,
        lower(regexp_replace(payment_method, (SELECT p FROM edge), '', 'g')) AS payment_method,
        order_ts,
        gross_amount,
        discount_amount,
        shipping_amount,
        net_amount
    FROM (SELECT DISTINCT * FROM shop_orders)
),
clean_order_rows AS (
    SELECT * REPLACE (coalesce(user_id, 'guest') AS user_id) FROM order_rows
),
clean_lines AS (
    SELECT
        lower(regexp_replace(order_id, (SELECT p FROM edge), '', 'g')) AS order_id,
        lower(regexp_replace(product_id, (SELECT p FROM edge), '', 'g')) AS product_id,
        quantity
    FROM (SELECT DISTINCT * FROM order_items)
),
clean_catalogue AS (
    SELECT
        lower(regexp_replace(product_id, (SELECT p FROM edge), '', 'g')) AS product_id,
        lower(regexp_replace(category, (SELECT p FROM edge), '', 'g')) AS category,
        lower(regexp_replace(title, (SELECT p FROM edge), '', 'g')) AS title,
        cost,
        rating
    FROM (SELECT DISTINCT * FROM products)
),
clean_users AS (
    SELECT
        lower(regexp_replace(user_id, (SELECT p FROM edge), '', 'g')) AS user_id,
        lower(regexp_replace(segment, (SELECT p FROM edge), '', 'g')) AS segment,
        lower(regexp_replace(preferred_device, (SELECT p FROM edge), '', 'g')) AS preferred_device,
        signup_date,
        city_tier
    FROM (SELECT DISTINCT * FROM shoppers)
),
-- Orders with their net amount capped at the quartiles less and plus 1.5 times their distance.
capped_rows AS (
    SELECT * REPLACE (CASE WHEN net_amount IS NOT NULL THEN greatest(q1 - 1.5 * (q3 - q1), least(q3 + 1.5 * (q3 - q1), net_amount)) END AS net_amount)
    FROM clean_order_rows, (SELECT quantile_cont(net_amount, 0.25) AS q1, quantile_cont(net_amount, 0.75) AS q3 FROM clean_order_rows)
),
labelled_visits AS (
    SELECT *, CASE variant WHEN 'a' THEN 'Variant A' WHEN 'b' THEN 'Variant B' WHEN 'not-eligible' THEN 'Baseline' ELSE variant END AS variant_label
    FROM clean_visits
),
-- Visits with the funnel steps that they reached at a known time.
flagged_visits AS (
    SELECT v.*, session_start_ts AS start_ts,
        coalesce(viewed, 0) AS has_product_view, coalesce(carted, 0) AS has_add_to_cart, coalesce(checkout, 0) AS has_begin_checkout,
        coalesce(paid, 0) AS has_payment_attempt, coalesce(purchased, 0) AS has_purchase
    FROM clean_visits v LEFT JOIN (
        SELECT session_id, max((event_type = 'product_view')::int) AS viewed, max((event_type = 'add_to_cart')::int) AS carted,
            max((event_type = 'begin_checkout')::int) AS checkout, max((event_type = 'payment_attempt')::int) AS paid,
            max((event_type = 'purchase')::int) AS purchased
        FROM clean_actions WHERE event_ts IS NOT NULL GROUP BY session_id
    ) USING (session_id)
),
-- The same with the attributes of their user, once per row that lists the user.
known_flagged_visits AS (
    SELECT v.*, u.city_tier, u.segment,
        CASE variant WHEN 'a' THEN 'Variant A' WHEN 'b' THEN 'Variant B' WHEN 'not-eligible' THEN 'Baseline' ELSE variant END AS variant_label
    FROM flagged_visits v LEFT JOIN clean_users u USING (user_id)
),
-- Visits per arm label and funnel step.
step_counts AS (
    SELECT variant_label, step_idx::int AS step_idx, step, sum(flag)::bigint AS sessions
    FROM (
        SELECT variant_label, unnest([1, 2, 3, 4, 5]) AS step_idx,
            unnest(['product_view', 'add_to_cart', 'begin_checkout', 'payment_attempt', 'purchase']) AS step,
            unnest([has_product_view, has_add_to_cart, has_begin_checkout, has_payment_attempt, has_purchase]) AS flag
        FROM known_flagged_visits
    ) GROUP BY ALL
),
step_losses AS (
    SELECT *, lag(sessions) OVER (PARTITION BY variant_label ORDER BY step_idx) AS previous,
        CASE WHEN step_idx = 1 THEN 100 WHEN previous = 0 THEN 0 ELSE 100.0::double * sessions / previous END AS rate
    FROM step_counts
),
