WITH months AS (
    SELECT brandname,
           date_trunc('month', order_day)::DATE AS month_start,
           sum(units)::BIGINT AS units,
           sum(exact_revenue)::DOUBLE / sum(units) AS weighted_price,
           sum(exact_revenue)::DOUBLE / sum(units * list_price) AS paid_ratio
    FROM typed_order_lines
    WHERE order_day IS NOT NULL AND units > 0 AND list_price > 0 AND unit_price <> 0
    GROUP BY brandname, month_start
)
SELECT months.*, previous.weighted_price AS previous_price
FROM months
LEFT JOIN months AS previous
  ON previous.brandname IS NOT DISTINCT FROM months.brandname
 AND previous.month_start = months.month_start - INTERVAL 1 MONTH
