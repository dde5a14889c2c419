WITH pauses AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) > INTERVAL 1800 SECONDS AS paused
    FROM typed_actions
    WHERE user_id IS NOT NULL AND event_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM pauses
)
SELECT user_id,
       min(event_ts) AS visit_start,
       max(event_ts) AS visit_end,
       count(*) AS action_count,
       count(*) FILTER (is_purchase) AS purchases,
       coalesce(round(sum(exact_price) FILTER (is_purchase), 2), 0)::DOUBLE AS revenue
FROM numbered
GROUP BY user_id, visit
