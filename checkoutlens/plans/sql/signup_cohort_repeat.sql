-- Per sign-up week, arm label and shop week: users, buyers and repeat buyers so far.
, signed AS (SELECT user_id, min(signup_date) AS signup_date FROM clean_users GROUP BY user_id HAVING min(signup_date) IS NOT NULL),
members AS (SELECT DISTINCT user_id, variant_label, signup_date FROM labelled_visits JOIN signed USING (user_id)),
weeks AS (SELECT DISTINCT CAST(date_trunc('week', order_ts) AS DATE) AS week FROM clean_order_rows WHERE order_ts IS NOT NULL),
counted AS (
    SELECT m.user_id, m.variant_label, o.order_ts
    FROM members m JOIN clean_order_rows o ON o.user_id = m.user_id AND o.order_ts >= m.signup_date
    WHERE EXISTS (SELECT 1 FROM labelled_visits v WHERE v.session_id = o.session_id AND v.variant_label = m.variant_label)
),
grid AS (
    SELECT m.*, CAST(date_trunc('week', signup_date) AS DATE) AS signup_week, week,
        (SELECT count(*) FROM counted c WHERE c.user_id = m.user_id AND c.variant_label = m.variant_label AND c.order_ts < week + INTERVAL 7 DAY) AS n
    FROM members m JOIN weeks ON week >= CAST(date_trunc('week', signup_date) AS DATE)
)
SELECT signup_week, variant_label, week, count(*) AS users, count(*) FILTER (n >= 1) AS buyers, count(*) FILTER (n >= 2) AS repeat_buyers
FROM grid GROUP BY signup_week, variant_label, week
