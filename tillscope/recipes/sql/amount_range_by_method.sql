SELECT payment_method, min(transaction_amount) AS min_amount, max(transaction_amount) AS max_amount
FROM typed_payments
GROUP BY ALL
