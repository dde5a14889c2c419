WITH rates AS (
    SELECT event_day, count(*) FILTER (is_purchase) / count(*) AS rate FROM typed_actions GROUP BY event_day
)
SELECT sale_day, sale.rate AS sale_rate, later.rate AS next_rate, later.rate / nullif(sale.rate, 0) AS rate_ratio
FROM (SELECT DATE '2019-11-11' + range::INTEGER AS sale_day FROM range(7))
LEFT JOIN rates AS sale ON sale.event_day = sale_day
LEFT JOIN rates AS later ON later.event_day = sale_day + 7
