WITH steps AS (
    SELECT unnest(list_distinct([brand, ''])) AS scope, user_id, event_ts, event_type, is_purchase
    FROM typed_actions
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
views AS (
    SELECT * FROM steps WHERE event_type = 'view'
),
carts AS (
    SELECT * FROM steps AS s
    WHERE event_type = 'cart'
      AND EXISTS (FROM views AS v WHERE v.scope = s.scope AND v.user_id = s.user_id AND v.event_ts <= s.event_ts)
),
purchases AS (
    SELECT * FROM steps AS s
    WHERE is_purchase
      AND EXISTS (FROM carts AS c WHERE c.scope = s.scope AND c.user_id = s.user_id AND c.event_ts <= s.event_ts)
),
funnel AS (
    SELECT nullif(scope, '') AS brand,
           (SELECT count(DISTINCT user_id) FROM views WHERE scope = scopes.scope) AS viewers,
           (SELECT count(DISTINCT user_id) FROM carts WHERE scope = scopes.scope) AS carters,
           (SELECT count(DISTINCT user_id) FROM purchases WHERE scope = scopes.scope) AS buyers
    FROM (SELECT scope FROM views UNION SELECT '') AS scopes
)
SELECT *, buyers / nullif(viewers, 0) AS conversion FROM funnel
