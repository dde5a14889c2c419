SELECT event_day,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_day = first_day) AS new_users,
       count(DISTINCT user_id) FILTER (is_purchase) AS buyers,
       coalesce(round(sum(exact_price) FILTER (is_purchase), 2), 0)::DOUBLE AS revenue,
       revenue / active_users AS revenue_per_user,
       revenue / nullif(buyers, 0) AS revenue_per_buyer
FROM typed_actions
JOIN (SELECT user_id, min(event_day) AS first_day FROM typed_actions GROUP BY user_id) USING (user_id)
WHERE event_day IS NOT NULL
GROUP BY event_day
