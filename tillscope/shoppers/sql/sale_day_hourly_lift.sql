WITH takings AS (
    SELECT event_day AS day, hour(event_ts) AS hour, exact_price FROM typed_actions WHERE is_purchase
),
hours AS (
    SELECT sale_day, event_hour,
           (SELECT sum(exact_price) FROM takings WHERE day = sale_day AND hour = event_hour) AS this_hour,
           (SELECT sum(exact_price) FROM takings WHERE day = sale_day AND hour <= event_hour) AS so_far,
           (SELECT sum(exact_price) FROM takings
            WHERE day BETWEEN DATE '2019-11-04' AND DATE '2019-11-10' AND hour = event_hour) AS week_before
    FROM (SELECT DATE '2019-11-11' + (range // 24)::INTEGER AS sale_day, (range % 24)::INTEGER AS event_hour FROM range(48))
)
SELECT sale_day, event_hour,
       round(coalesce(this_hour, 0), 2)::DOUBLE AS revenue,
       round(coalesce(so_far, 0), 2)::DOUBLE AS running_revenue,
       round(coalesce(week_before, 0), 2)::DOUBLE / 7 AS usual_revenue,
       revenue / nullif(usual_revenue, 0) AS lift
FROM hours
