WITH purchases AS (
    SELECT user_id, exact_price,
           date_trunc('week', event_day)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM typed_actions
    WHERE is_purchase AND user_id IS NOT NULL AND event_day IS NOT NULL
)
SELECT cohort_week,
       ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT user_id) AS buyers,
       cohort_size,
       buyers / cohort_size AS retention,
       round(sum(exact_price), 2)::DOUBLE AS revenue
FROM purchases
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM purchases GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
