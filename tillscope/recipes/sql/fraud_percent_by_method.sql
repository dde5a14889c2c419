SELECT payment_method,
       printf('%.3f%%', round_even(100000 * count(*) FILTER (is_fraud) / count(*), 0) / 1000) AS fraud_percent
FROM typed_payments
GROUP BY payment_method
