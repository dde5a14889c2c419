SELECT line_no, transaction_amount, transaction_hour
FROM typed_payments
WHERE is_fraud AND transaction_amount <> 0 AND (transaction_amount > 1000 OR time_slot = '23-5')
