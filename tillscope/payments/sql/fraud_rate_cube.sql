SELECT grouping(product_category, payment_method, account_band)::INTEGER AS rolled_up,
       product_category, payment_method, account_band,
       count(*) AS payment_count,
       count(*) FILTER (is_fraud) AS frauds,
       frauds / payment_count AS fraud_rate,
       coalesce(sum(exact_amount) FILTER (is_fraud), 0)::DOUBLE AS fraud_amount
FROM typed_payments
GROUP BY CUBE (product_category, payment_method, account_band)
HAVING count(*) > 0
