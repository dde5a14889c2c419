SELECT user_id, max(event_day) AS last_day FROM typed_actions WHERE user_id IS NOT NULL GROUP BY ALL
