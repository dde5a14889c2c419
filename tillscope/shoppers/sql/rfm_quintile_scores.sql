WITH buyers AS (
    SELECT user_id,
           (DATE '2019-12-01' - max(event_day))::INTEGER AS recency,
           count(*) AS frequency,
           coalesce(round(sum(exact_price), 2), 0)::DOUBLE AS spend
    FROM typed_actions
    WHERE is_purchase AND user_id IS NOT NULL AND event_day IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
