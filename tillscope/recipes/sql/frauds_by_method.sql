SELECT payment_method, count(*) AS payment_count, count(*) FILTER (is_fraud) AS frauds FROM typed_payments GROUP BY ALL
