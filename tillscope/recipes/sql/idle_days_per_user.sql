SELECT user_id, (DATE '2019-12-01' - max(event_day))::INTEGER AS idle_days
FROM typed_actions
WHERE user_id IS NOT NULL
GROUP BY user_id
