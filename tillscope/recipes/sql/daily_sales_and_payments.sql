SELECT *
FROM (SELECT order_day AS day, sum(units)::BIGINT AS units FROM typed_order_lines GROUP BY ALL)
JOIN (
    SELECT payment_day AS day, count(*) AS payment_count, count(*) FILTER (is_fraud) AS frauds
    FROM typed_payments
    GROUP BY ALL
) USING (day)
