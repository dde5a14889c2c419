SELECT days.product_category, days.payment_day,
       count(*) FILTER (p.payment_day = days.payment_day) AS payment_count,
       count(*) FILTER (p.payment_day = days.payment_day AND is_fraud) AS frauds,
       count(*) AS payments_7d,
       count(*) FILTER (is_fraud) AS frauds_7d,
       frauds_7d / payments_7d AS fraud_rate_7d
FROM (SELECT DISTINCT product_category, payment_day FROM typed_payments) AS days
JOIN typed_payments AS p
  ON p.product_category IS NOT DISTINCT FROM days.product_category
 AND p.payment_day BETWEEN days.payment_day - 6 AND days.payment_day
GROUP BY days.product_category, days.payment_day
