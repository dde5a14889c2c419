SELECT try_cast(regexp_extract(substr(event_time, 12, 2), '^([+-]?\d+)\.?$', 1) AS INTEGER) AS event_hour,
       count(*) AS count
FROM typed_actions
GROUP BY ALL
