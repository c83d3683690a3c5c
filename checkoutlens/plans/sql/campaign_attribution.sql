-- Each order goes to the latest campaign visit up to it, of its visit or its user.
, placed AS (SELECT row_number() OVER () AS n, * FROM capped_rows),
credited AS (
    SELECT n, max({'at': v.session_start_ts, 's': v.session_id, 'c': v.campaign_id}) AS visit
    FROM placed o JOIN clean_visits v
        ON v.campaign_id IS NOT NULL AND v.session_start_ts <= o.order_ts
        AND (v.session_id = o.session_id OR (v.user_id = o.user_id AND o.user_id <> 'guest'))
    GROUP BY n
)
SELECT coalesce(visit.c, 'none') AS campaign_id, count(*) AS orders, coalesce(sum(net_amount), 0) AS net_revenue,
    count(*) FILTER (visit IS NOT NULL AND visit.s IS DISTINCT FROM session_id) AS earlier_visit_orders
FROM placed LEFT JOIN credited USING (n)
GROUP BY 1
