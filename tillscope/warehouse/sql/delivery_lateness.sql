SELECT load_date,
       count(*) AS row_count,
       count(*) - count(event_day) AS undated_rows,
       count(*) FILTER (event_day < load_date) AS late_rows,
       count(DISTINCT event_day) FILTER (event_day < load_date) AS days_reopened,
       greatest(max(load_date - event_day), 0)::INTEGER AS most_days_late
FROM typed_actions
GROUP BY load_date
