WITH snapshots AS (
    SELECT anchor, user_id,
           round(100 - (anchor - max(event_day)) + count(*) FILTER (is_purchase) + sum(exact_price) FILTER (is_purchase), 2)
               AS score
    FROM typed_actions
    JOIN (VALUES (DATE '2019-11-11'), (DATE '2019-12-01')) AS anchors (anchor) ON event_day < anchor
    WHERE user_id IS NOT NULL
    GROUP BY anchor, user_id
    HAVING bool_or(is_purchase)
),
tiers AS (
    SELECT anchor, user_id, len([edge FOR edge IN [1, 100, 130, 160, 190, 220, 300] IF score > edge])::INTEGER AS tier
    FROM snapshots
)
SELECT earlier.tier AS tier_before, later.tier AS tier_after, count(*) AS user_count
FROM tiers AS later
LEFT JOIN tiers AS earlier ON earlier.user_id = later.user_id AND earlier.anchor = DATE '2019-11-11'
WHERE later.anchor = DATE '2019-12-01'
GROUP BY ALL
