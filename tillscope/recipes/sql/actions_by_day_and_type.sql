SELECT event_day, event_type, count(*) AS count FROM typed_actions GROUP BY ALL
